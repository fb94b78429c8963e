SELECT 'titles' AS stage, count(*) AS rowCount FROM @silver_titles
UNION ALL SELECT 'movies', count(*) FROM @catalog_movies
UNION ALL SELECT 'titled', count(title) FROM @catalog_movies
UNION ALL SELECT 'paired', count(title) FROM @rated_movies
UNION ALL SELECT 'gold', count(*) FROM @winning_rows
