-- Once the last years are delivered, gold is what one full load gives.
SELECT * FROM @gold_movies
