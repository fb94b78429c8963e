SELECT id, title, releaseYear, movieLink, fileYear, imdbScore, imdbVotes, imdbRatingSource FROM @rated_movies
