SELECT DISTINCT w.title, w.releaseYear, m.id AS droppedId, w.id AS keptId
FROM @winning_rows w JOIN @catalog_movies m ON w.title = m.title AND w.releaseYear IS NOT DISTINCT FROM m.releaseYear
WHERE m.id IS NOT NULL AND m.id IS DISTINCT FROM w.id
