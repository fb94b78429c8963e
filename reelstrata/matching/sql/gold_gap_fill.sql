WITH timed AS (
    SELECT *, CASE WHEN regexp_full_match(runtime, '\d+h|\d+m|\d+h ?\d+m')
                   THEN TRY_CAST(coalesce(TRY_CAST(regexp_extract(runtime, '(\d+)h', 1) AS DOUBLE), 0) * 60
                                 + coalesce(TRY_CAST(regexp_extract(runtime, '(\d+)m', 1) AS DOUBLE), 0) AS INT)
              END AS minutes
    FROM @identified_ratings
), offers AS (
    SELECT imdbId,
           last(ageCertification ORDER BY fileYear, ageCertification) FILTER (ageCertification <> '') AS mpa,
           last(minutes ORDER BY fileYear, minutes) FILTER (minutes IS NOT NULL) AS minutes
    FROM timed
    GROUP BY imdbId
), fills AS (
    SELECT title, releaseYear, CASE WHEN coalesce(w.ageCertification, '') = '' THEN mpa END AS ageCertification,
           CASE WHEN w.runtime IS NULL THEN minutes END AS runtime
    FROM @winning_rows w JOIN offers o ON w.ratingsKey = o.imdbId
)
SELECT * FROM fills WHERE ageCertification IS NOT NULL OR runtime IS NOT NULL
