WITH names AS (
    SELECT path, dataset, unnest(f) AS rawName FROM @landed_records WHERE recordNumber = 0
), camel AS (
    SELECT *, regexp_extract_all(lower(rawName), '[\pL\pN]+') AS pieces,
           coalesce(pieces[1] || array_to_string([upper(p[1]) || p[2:] FOR p IN pieces[2:]] || [''], ''), rawName)
               AS camelName
    FROM names WHERE rawName IS NOT NULL
)
SELECT dataset, rawName, camelName, count(DISTINCT path) AS fileCount, bool_or(namesakes > 1) AS clashes
FROM (SELECT *, count(*) OVER (PARTITION BY path, camelName) AS namesakes FROM camel)
GROUP BY ALL
