WITH latest AS (
    FROM @identified_ratings WHERE imdbScore IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdbId ORDER BY fileYear DESC, imdbScore DESC) = 1
)
SELECT DISTINCT id, r.imdbId, m.imdbScore AS catalogScore, r.imdbScore AS ratingsScore, fileYear,
       r.imdbScore - m.imdbScore AS gap
FROM @catalog_movies m JOIN latest r ON m.ratingsKey = r.imdbId
WHERE id IS NOT NULL AND m.imdbScore <> r.imdbScore
