WITH films AS (SELECT *, count(*) OVER (PARTITION BY releaseYear) AS yearFilms FROM @winning_rows),
filed AS (
    SELECT DISTINCT *, trim(unnest(regexp_extract_all(productionCountries, '''([^'']*)''', 1)), ' ') AS country
    FROM films
)
SELECT country, releaseYear, count(*) AS Movies, count(*) / min(yearFilms) AS share, avg(imdbScore) AS avgScore,
       sum(imdbVotes)::BIGINT AS totalVotes
FROM filed
WHERE country <> ''
GROUP BY ALL
