WITH RECURSIVE movies AS (SELECT * FROM @catalog_movies WHERE id IS NOT NULL),
links AS (
    SELECT a.id, b.id AS other FROM movies a JOIN movies b USING (ratingsKey)
    UNION SELECT a.id, b.id FROM movies a JOIN movies b USING (title, releaseYear) WHERE title <> ''
), reach(id, other) AS (
    SELECT id, id FROM movies UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id
)
SELECT id, min(other) AS clusterId, count(*) AS clusterSize FROM reach GROUP BY id
