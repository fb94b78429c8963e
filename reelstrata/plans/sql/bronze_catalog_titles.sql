WITH records AS (
    SELECT f, [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END FOR x IN f] AS n
    FROM @landed_records
    WHERE dataset = 'titles' AND recordNumber > 0
)
SELECT f[1] AS id, f[2] AS title, f[3] AS type, f[4] AS description, f[5] AS releaseYear, f[6] AS ageCertification,
       f[7] AS runtime, f[8] AS genres, f[9] AS productionCountries, f[10] AS seasons, f[11] AS imdbId,
       n[12] AS imdbScore, n[13] AS imdbVotes, n[14] AS tmdbPopularity, n[15] AS tmdbScore
FROM records
