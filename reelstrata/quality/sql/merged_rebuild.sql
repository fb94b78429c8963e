WITH lists AS (
    SELECT trim(COLUMNS(*), ' ') AS "\0", regexp_extract(file_path, '/Data/([0-9]{4})/', 1) AS fileYear
    FROM ratings_movies
), details AS (
    SELECT trim(COLUMNS(*), ' ') AS "\0", regexp_extract(file_path, '/Data/([0-9]{4})/', 1) AS fileYear
    FROM ratings_advanced
)
SELECT DISTINCT title, coalesce(l.movie_link, d.movie_link) AS movieLink, year, duration, mpa, rating, votes, budget,
       grossworldwwide, gross_us_canada AS grossUsCanada, opening_weekend_usd AS openingWeekendUsd,
       coalesce(l.fileYear, d.fileYear) AS fileYear
FROM lists l FULL JOIN details d ON l.fileYear = d.fileYear AND nullif(l.movie_link, '') = d.movie_link
