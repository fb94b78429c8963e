SELECT d.personId AS directorId, c.personId AS actorId, count(DISTINCT id) AS Movies
FROM @silver_credits c JOIN @film_director d USING (id)
WHERE lower(role) = 'actor' AND c.personId <> d.personId AND id IN (SELECT id FROM @catalog_movies)
GROUP BY ALL
HAVING Movies >= 2
