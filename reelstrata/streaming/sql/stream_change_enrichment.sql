WITH pairs AS (
    SELECT changeId, c.id, c.title, movieLink, coalesce(r.imdbScore, c.imdbScore) AS imdbScore,
           coalesce(r.imdbVotes, c.imdbVotes) AS imdbVotes, director
    FROM @cleaned_changes c
    LEFT JOIN @identified_ratings r ON lower(c.imdbId) = r.imdbId
    LEFT JOIN @film_director d ON c.id = d.id
    WHERE NOT deleted AND lower(type) = 'movie'
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY changeId ORDER BY imdbScore DESC, imdbVotes DESC, movieLink) = 1
