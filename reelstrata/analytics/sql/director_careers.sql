SELECT director, count(*) AS Movies, min(releaseYear) AS firstYear, max(releaseYear) AS lastYear,
       avg(imdbScore) AS avgScore, first(title ORDER BY imdbScore DESC, imdbVotes DESC, title) AS bestTitle
FROM @gold_movies
WHERE director IS NOT NULL
GROUP BY ALL
