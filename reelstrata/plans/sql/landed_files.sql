-- Every landed file with the dataset and file year that its path gives.
SELECT path, content,
       CASE WHEN regexp_matches(path, '/Data/[^/]*/merged_movies_data_[^/]*\.csv$') THEN 'merged'
            WHEN regexp_matches(path, '/Data/[^/]*/imdb_movies_[^/]*\.csv$') THEN 'movies'
            WHEN regexp_matches(path, '/Data/[^/]*/advanced_movies_details_[^/]*\.csv$') THEN 'advanced'
            WHEN ends_with(path, '/titles.csv') THEN 'titles'
            WHEN ends_with(path, '/credits.csv') THEN 'credits' END AS dataset,
       regexp_extract(path, '/Data/([0-9]{4})/', 1) AS fileYear
FROM landing_files
