WITH records AS @landed_records,
reached AS (SELECT path, dataset, generate_subscripts(f, 1) AS place FROM records WHERE recordNumber = 0),
cells AS (
    SELECT h.dataset, place, r.f[place] AS x FROM reached h LEFT JOIN records r ON h.path = r.path AND recordNumber > 0
)
SELECT dataset, place::INT AS "position",
       CASE count(x)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(x AS INT)) FILTER (regexp_full_match(x, '[+-]?\d+')) THEN 'int'
           WHEN count(TRY_CAST(x AS BIGINT)) FILTER (regexp_full_match(x, '[+-]?\d+')) THEN 'bigint'
           WHEN count(x) FILTER (regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
           ELSE 'string' END AS inferredType,
       count(x) AS valueCount
FROM cells
GROUP BY dataset, place
