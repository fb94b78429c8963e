SELECT imdbId, title, releaseYear, fileYear, imdbScore, imdbVotes
FROM @identified_ratings r ANTI JOIN @silver_titles t ON r.imdbId = lower(t.imdbId)
QUALIFY row_number() OVER (
    PARTITION BY imdbId ORDER BY fileYear DESC, imdbVotes DESC, imdbScore DESC, title, releaseYear
) = 1
