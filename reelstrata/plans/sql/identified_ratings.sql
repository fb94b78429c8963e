SELECT * FROM @silver_ratings WHERE imdbId <> ''
