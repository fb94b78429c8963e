SELECT releaseYear,
       row_number() OVER (PARTITION BY releaseYear ORDER BY imdbScore DESC, imdbVotes DESC, title)::INT AS place,
       title, director, imdbScore, imdbVotes
FROM @gold_movies
WHERE releaseYear IS NOT NULL AND imdbScore IS NOT NULL
QUALIFY place <= 10
