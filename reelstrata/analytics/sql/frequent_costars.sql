WITH parts AS (
    FROM (SELECT DISTINCT personId, id FROM @silver_credits WHERE lower(role) = 'actor')
    QUALIFY count(id) OVER (PARTITION BY personId) >= 3
)
SELECT a.personId AS personA, b.personId AS personB, count(*) AS sharedTitles
FROM parts a JOIN parts b ON a.id = b.id AND a.personId < b.personId
GROUP BY ALL
HAVING sharedTitles >= 3
