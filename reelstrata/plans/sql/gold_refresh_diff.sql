SELECT coalesce(o.title, n.title) AS title, coalesce(o.releaseYear, n.releaseYear) AS releaseYear,
       CASE WHEN o.title IS NULL THEN 'added' WHEN n.title IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.imdbScore AS oldScore, n.imdbScore AS newScore, o.director AS oldDirector, n.director AS newDirector
FROM @gold_movies o
FULL JOIN @gold_incremental_refresh n ON o.title = n.title AND o.releaseYear IS NOT DISTINCT FROM n.releaseYear
WHERE o IS DISTINCT FROM n
