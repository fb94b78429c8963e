SELECT id, personId, name AS director, count(DISTINCT personId) OVER (PARTITION BY id) AS directorCount
FROM @silver_credits
WHERE lower(role) = 'director' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY personId NULLS FIRST, name NULLS LAST) = 1
