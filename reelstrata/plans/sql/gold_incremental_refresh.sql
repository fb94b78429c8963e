WITH changed AS @changed_catalog
SELECT * FROM (WITH catalog_titles AS (FROM changed) FROM @gold_movies)
