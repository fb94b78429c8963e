WITH ratings AS @identified_ratings,
judged AS (
    SELECT m.id, m.title, m.releaseYear, lower(m.imdbId) AS ownId, count(r.imdbId) > 0 AS byTitle,
           bool_or(r.imdbId = m.ratingsKey) AS agrees
    FROM @catalog_movies m
    LEFT JOIN ratings r ON nullif(lower(m.title), '') = lower(r.title) AND m.releaseYear = r.releaseYear
    GROUP BY ALL
)
SELECT CASE WHEN agrees THEN 'agree'
            WHEN ownId IN (SELECT imdbId FROM ratings) THEN CASE WHEN byTitle THEN 'conflict' ELSE 'id_only' END
            WHEN byTitle THEN 'title_only' ELSE 'neither' END AS outcome,
       count(*) AS Movies
FROM judged
GROUP BY 1
