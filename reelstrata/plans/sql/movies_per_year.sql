SELECT releaseYear, count(DISTINCT title) AS Movies
FROM @catalog_movies
WHERE title IS NOT NULL
GROUP BY ALL
ORDER BY releaseYear DESC NULLS LAST
