WITH films AS (
    SELECT *, avg(imdbScore) OVER (PARTITION BY releaseYear) AS mean,
           round((imdbVotes * imdbScore + 5000 * mean) / (imdbVotes::DOUBLE + 5000), 6) AS weightedScore
    FROM @winning_rows
    WHERE releaseYear IS NOT NULL AND imdbScore BETWEEN 1 AND 10 AND imdbVotes > 0
)
SELECT releaseYear, row_number() OVER (PARTITION BY releaseYear ORDER BY weightedScore DESC, title)::INT AS place,
       title, imdbScore, imdbVotes, weightedScore
FROM films
QUALIFY place <= 10
