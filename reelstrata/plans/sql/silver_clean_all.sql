WITH counts(dataset, rowsIn, outsideYears, rowsOut) AS (
    SELECT 'ratings', count(*), count(*) FILTER (coalesce(TRY_CAST(fileYear AS INT), 0) NOT BETWEEN 2010 AND 2025),
           (SELECT count(*) FROM @silver_ratings)
    FROM @cleaned_ratings
    UNION ALL SELECT 'titles', count(*), 0, (SELECT count(*) FROM @silver_titles) FROM catalog_titles
    UNION ALL SELECT 'credits', count(*), 0, (SELECT count(*) FROM @silver_credits) FROM catalog_credits
)
SELECT dataset, rowsIn, outsideYears, rowsIn - outsideYears - rowsOut AS duplicates, rowsOut FROM counts
