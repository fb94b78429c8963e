WITH cells(sourceTable, sourceColumn, raw) AS (
    SELECT 'ratings_merged', unnest(['year', 'rating', 'votes', 'movie_link']), unnest([year, rating, votes, movie_link])
    FROM ratings_merged
    UNION ALL
    SELECT 'catalog_titles', unnest(['release_year', 'runtime', 'seasons']), unnest([release_year, runtime, seasons])
    FROM catalog_titles
), parsed AS (
    SELECT sourceTable, sourceColumn, trim(raw, ' ') AS rawValue,
           CASE sourceColumn || right(rawValue, 1) WHEN 'votesK' THEN 1e3 WHEN 'votesM' THEN 1e6 ELSE 1 END AS unit,
           CASE unit WHEN 1 THEN rawValue ELSE rawValue[:-2] END AS digits
    FROM cells WHERE rawValue <> ''
), judged AS (
    SELECT sourceTable, sourceColumn, rawValue,
           CASE WHEN sourceColumn = 'movie_link'
                    THEN CASE WHEN NOT regexp_matches(rawValue, '/title/tt[0-9]+/') THEN 'no_id' END
                WHEN NOT regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    OR NOT isfinite(TRY_CAST(digits AS DOUBLE)) THEN 'not_a_number'
                WHEN sourceColumn <> 'rating' AND TRY_CAST(trunc(TRY_CAST(digits AS DOUBLE) * unit) AS INT) IS NULL
                    THEN 'overflow' END AS reason
    FROM parsed
)
SELECT *, count(*) AS rowCount FROM judged WHERE reason IS NOT NULL GROUP BY ALL
