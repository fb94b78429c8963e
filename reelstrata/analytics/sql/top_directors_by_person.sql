WITH spellings AS (
    SELECT personId, director, count(*) AS films
    FROM @winning_rows w JOIN @film_director d ON w.id = d.id
    WHERE personId IS NOT NULL
    GROUP BY ALL
)
SELECT personId, first(director ORDER BY director IS NULL, films DESC, director) AS director,
       count(director) AS spellings, sum(films)::BIGINT AS Movies
FROM spellings
GROUP BY personId
ORDER BY Movies DESC, personId
LIMIT 10
