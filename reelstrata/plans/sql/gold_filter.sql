SELECT * FROM @gold_movies
WHERE releaseYear BETWEEN 2012 AND 2024 AND ageCertification IN ('PG-13', 'R') AND genres LIKE '%drama%'
  AND imdbScore >= 6
