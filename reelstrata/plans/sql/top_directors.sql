SELECT director, count(*) AS Movies FROM @gold_movies
GROUP BY ALL HAVING director IS NOT NULL ORDER BY Movies DESC, director LIMIT 10
