WITH titles AS (
    SELECT id, bool_or(lower(type) = 'movie') AS isMovie FROM @silver_titles WHERE id IS NOT NULL GROUP BY id
), credits AS (
    SELECT trim(id, ' ') AS id, count(*) AS n, count(*) FILTER (lower(trim(role, ' ')) = 'director') AS directors
    FROM catalog_credits WHERE id IS NOT NULL GROUP BY 1
)
SELECT coalesce(t.id, c.id) AS id,
       CASE WHEN t.id IS NULL THEN 'no_title' WHEN isMovie AND c.id IS NULL THEN 'no_credits'
            WHEN isMovie AND directors = 0 THEN 'no_director' END AS problem,
       coalesce(n, 0) AS creditRows
FROM titles t FULL JOIN credits c ON t.id = c.id
WHERE problem IS NOT NULL
