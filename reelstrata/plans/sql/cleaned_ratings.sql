-- The merged ratings of all file years, repeats included, with the votes as a 64-bit number too.
WITH parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(TRY_CAST(x AS DOUBLE)) THEN x END
               FOR x IN [trim(year, ' '), trim(rating, ' '), regexp_replace(trim(votes, ' '), '[KM]$', '')]] AS numbers,
           CASE right(trim(votes, ' '), 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END AS unit,
           TRY_CAST(trunc(TRY_CAST(numbers[3] AS DECIMAL(30, 10)) * unit) AS BIGINT) AS allVotes
    FROM ratings_merged
)
SELECT trim(title, ' ') AS title, trim(movie_link, ' ') AS movieLink,
       TRY_CAST(trunc(numbers[1]::DOUBLE) AS INT) AS releaseYear, trim(duration, ' ') AS runtime,
       trim(mpa, ' ') AS ageCertification, numbers[2]::DOUBLE AS imdbScore, TRY_CAST(allVotes AS INT) AS imdbVotes,
       trim(budget, ' ') AS budget, trim(grossworldwwide, ' ') AS grossWorldwide,
       trim(gross_us_canada, ' ') AS grossUsCanada, trim(opening_weekend_usd, ' ') AS openingWeekendUsd,
       regexp_extract(file_path, '/Data/([0-9]{4})/', 1) AS fileYear,
       regexp_extract(movie_link, '/title/(tt[0-9]+)/', 1) AS imdbId, allVotes
FROM parsed
