WITH rebuilt AS @merged_rebuild,
merged AS (
    SELECT trim(COLUMNS(* EXCLUDE (file_path)), ' '), regexp_extract(file_path, '/Data/([0-9]{4})/', 1) AS fileYear
    FROM ratings_merged
), sides AS (
    SELECT fileYear, 'both' AS side FROM (FROM rebuilt INTERSECT FROM merged)
    UNION ALL SELECT fileYear, 'merged' FROM (FROM merged EXCEPT FROM rebuilt)
    UNION ALL SELECT fileYear, 'rebuilt' FROM (FROM rebuilt EXCEPT FROM merged)
)
SELECT fileYear, count(*) FILTER (side = 'both') AS matching, count(*) FILTER (side = 'merged') AS onlyMerged,
       count(*) FILTER (side = 'rebuilt') AS onlyRebuilt
FROM sides
GROUP BY ALL
