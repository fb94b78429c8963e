SELECT c.personId, count(DISTINCT id) AS directed, count(DISTINCT id) FILTER (c.personId = d.personId) AS chosen,
       directed - chosen AS lost
FROM @silver_credits c JOIN @film_director d USING (id)
WHERE lower(role) = 'director' AND c.personId IS NOT NULL AND id IN (SELECT id FROM @catalog_movies)
GROUP BY c.personId
