WITH headers AS (
    SELECT path, dataset, [coalesce(x, '') FOR x IN f] AS header,
           [regexp_replace(lower(x), '[^\pL\pN]', '', 'g') FOR x IN header] AS bare
    FROM @landed_records WHERE recordNumber = 0
), usual AS (
    SELECT dataset, header, bare FROM headers GROUP BY dataset, header, bare
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, min(path)) = 1
)
SELECT l.path, l.dataset, coalesce(len(h.header), 0)::INT AS fieldCount,
       CASE WHEN h.path IS NULL THEN 'empty' WHEN h.header = u.header THEN 'same' WHEN h.bare = u.bare THEN 'respelled'
            WHEN list_sort(h.bare) = list_sort(u.bare) THEN 'reordered' ELSE 'changed' END AS status
FROM @landed_files l LEFT JOIN headers h ON l.path = h.path LEFT JOIN usual u ON l.dataset = u.dataset
WHERE l.dataset IS NOT NULL
