-- The silver titles of type movie, with the key that matches them to ratings.
SELECT *, nullif(lower(imdbId), '') AS ratingsKey FROM @silver_titles WHERE lower(type) = 'movie'
