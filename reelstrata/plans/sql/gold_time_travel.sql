-- Every row that an id has had competes at every moment of its film, and moments with the same winner are joined up.
WITH changes AS (
    FROM @cleaned_changes QUALIFY row_number() OVER (PARTITION BY id, changedAt ORDER BY changeId DESC) = 1
), versions AS (
    SELECT *, changedAt AS since, lead(changedAt, 1, 'infinity') OVER (PARTITION BY id ORDER BY changedAt) AS till
    FROM changes QUALIFY NOT deleted
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '-infinity' AS since,
           coalesce((SELECT min(changedAt) FROM changes c WHERE c.id = t.id), 'infinity') AS till
    FROM @silver_titles t
), entrants AS (
    SELECT title, releaseYear, v.id, since, till, description, ageCertification, runtime, genres, productionCountries,
           r.movieLink, coalesce(r.imdbScore, v.imdbScore) AS imdbScore, coalesce(r.imdbVotes, v.imdbVotes) AS imdbVotes,
           tmdbPopularity, tmdbScore, director
    FROM versions v
    LEFT JOIN (SELECT imdbId, movieLink, imdbScore, imdbVotes FROM @identified_ratings) r ON lower(v.imdbId) = r.imdbId
    LEFT JOIN @film_director d ON v.id = d.id
    WHERE lower(type) = 'movie' AND title IS NOT NULL
), winners AS (
    SELECT m.*, e.* EXCLUDE (title, releaseYear),
           [since IS NULL]::VARCHAR || to_json((description, ageCertification, runtime, genres, productionCountries,
               movieLink, imdbScore + 0.0, imdbVotes, tmdbPopularity + 0.0, tmdbScore, director)) AS state
    FROM (SELECT DISTINCT title, releaseYear, unnest([since, till]) AS moment FROM entrants) m
    LEFT JOIN entrants e
        ON m.title = e.title AND m.releaseYear IS NOT DISTINCT FROM e.releaseYear AND since <= moment AND moment < till
    QUALIFY row_number() OVER (
        PARTITION BY m.title, m.releaseYear, moment
        ORDER BY imdbScore DESC, imdbVotes DESC, id, movieLink, description, ageCertification, runtime, genres,
                 productionCountries, tmdbPopularity, tmdbScore
    ) = 1
), turns AS (
    FROM winners QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY title, releaseYear ORDER BY moment)
)
SELECT title, description, releaseYear, ageCertification, runtime, genres, productionCountries, movieLink, imdbScore,
       imdbVotes, tmdbPopularity, tmdbScore, director, nullif(moment, '-infinity') AS validFrom,
       nullif(lead(moment) OVER (PARTITION BY title, releaseYear ORDER BY moment), 'infinity') AS validTo
FROM turns
QUALIFY since IS NOT NULL
