WITH cells AS (
    SELECT 'catalog_titles' AS sourceTable, sourceColumn, raw FROM catalog_titles
    UNPIVOT INCLUDE NULLS (raw FOR sourceColumn IN (
        id, title, type, description, release_year, age_certification, runtime, genres, production_countries, seasons,
        imdb_id
    ))
    UNION ALL SELECT 'catalog_credits', sourceColumn, raw FROM catalog_credits
    UNPIVOT INCLUDE NULLS (raw FOR sourceColumn IN (id, name, "character", role))
    UNION ALL SELECT 'ratings_merged', sourceColumn, raw FROM ratings_merged
    UNPIVOT INCLUDE NULLS (raw FOR sourceColumn IN (*))
), text_columns AS (
    SELECT table_name AS sourceTable, column_name AS sourceColumn FROM information_schema.columns
    WHERE table_name IN ('catalog_titles', 'catalog_credits', 'ratings_merged') AND data_type = 'VARCHAR'
)
SELECT sourceTable, sourceColumn, count(cells.sourceColumn) AS rowCount, rowCount - count(raw) AS "nulls",
       count(*) FILTER (trim(raw, ' ') = '') AS blanks, count(*) FILTER (trim(raw, ' ') <> raw) AS padded,
       count(DISTINCT trim(raw, ' ')) AS distinctValues, max(length(raw))::INT AS maxLength
FROM text_columns LEFT JOIN cells USING (sourceTable, sourceColumn)
GROUP BY sourceTable, sourceColumn
