-- Each movie with each of its ratings, or alone if it has none.
SELECT m.* REPLACE (coalesce(r.imdbScore, m.imdbScore) AS imdbScore, coalesce(r.imdbVotes, m.imdbVotes) AS imdbVotes),
       r.movieLink, r.fileYear, CASE WHEN r.imdbScore IS NULL THEN 'netflix' ELSE 'imdb' END AS imdbRatingSource
FROM @catalog_movies m LEFT JOIN @silver_ratings r ON m.ratingsKey = r.imdbId
