WITH credits AS (SELECT * FROM @silver_credits WHERE personId IS NOT NULL),
names AS (
    SELECT personId, name FROM credits WHERE name <> '' GROUP BY personId, name
    QUALIFY row_number() OVER (PARTITION BY personId ORDER BY count(*) DESC, name) = 1
)
SELECT personId, n.name, count(DISTINCT nullif(c.name, '')) AS spellings,
       count(DISTINCT id) FILTER (lower(role) = 'actor') AS titlesActed,
       count(DISTINCT id) FILTER (lower(role) = 'director') AS titlesDirected
FROM credits c LEFT JOIN names n USING (personId)
GROUP BY ALL
