SELECT id, count(DISTINCT r.imdbId) AS candidates,
       CASE count(DISTINCT r.imdbId) WHEN 1 THEN min(r.imdbId) END AS imdbId
FROM @catalog_movies m
LEFT JOIN @identified_ratings r ON nullif(lower(m.title), '') = lower(r.title) AND m.releaseYear = r.releaseYear
WHERE id IS NOT NULL AND ratingsKey IS NULL
GROUP BY id
