-- The pairing that stands for each gold film.
SELECT * FROM @rated_movies
WHERE title IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY title, releaseYear
    ORDER BY imdbScore DESC, imdbVotes DESC, id, movieLink, description, ageCertification, runtime, genres,
             productionCountries, tmdbPopularity, tmdbScore, imdbRatingSource
) = 1
