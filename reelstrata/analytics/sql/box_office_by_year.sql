WITH films AS (
    SELECT imdbId, releaseYear, TRY_CAST(replace(grossWorldwide[2:], ',', '') AS BIGINT) AS gross
    FROM @identified_ratings
    WHERE regexp_full_match(grossWorldwide, '\$[0-9][0-9,]*') AND gross IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdbId ORDER BY fileYear DESC, gross DESC, releaseYear) = 1
)
SELECT releaseYear, count(*) AS films, TRY_CAST(sum(gross) AS BIGINT) AS totalGross, median(gross) AS medianGross,
       first(imdbId ORDER BY gross DESC, imdbId) AS topImdbId
FROM films
GROUP BY ALL
