-- The catalogue's rows (without a changeId) and its changes, trimmed and typed.
WITH versions AS (
    SELECT *, [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
               FOR x IN [release_year, runtime, seasons]] AS numbers
    FROM (FROM catalog_titles UNION ALL BY NAME FROM title_changes)
)
SELECT change_id AS changeId, changed_at AS changedAt, received_at AS receivedAt, deleted,
       trim(id, ' ') AS id, trim(title, ' ') AS title, trim(type, ' ') AS type, trim(description, ' ') AS description,
       TRY_CAST(trunc(numbers[1]) AS INT) AS releaseYear, trim(age_certification, ' ') AS ageCertification,
       TRY_CAST(trunc(numbers[2]) AS INT) AS runtime, trim(genres, ' ') AS genres,
       trim(production_countries, ' ') AS productionCountries, TRY_CAST(trunc(numbers[3]) AS INT) AS seasons,
       trim(imdb_id, ' ') AS imdbId, CASE WHEN isfinite(imdb_score) THEN imdb_score END AS imdbScore,
       TRY_CAST(trunc(imdb_votes) AS INT) AS imdbVotes,
       CASE WHEN isfinite(tmdb_popularity) THEN tmdb_popularity END AS tmdbPopularity,
       TRY_CAST(trunc(tmdb_score) AS INT) AS tmdbScore
FROM versions
