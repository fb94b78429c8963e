-- Doubled quotes are no escape in these files: a field that has them stays as written.
WITH records AS (
    SELECT [CASE WHEN contains(f[i], '"') THEN raw[i] ELSE f[i] END FOR i IN range(1, 6)] AS f
    FROM @landed_records
    WHERE dataset = 'credits' AND recordNumber > 0
)
SELECT CASE WHEN regexp_full_match(f[1], ' *[+-]?\d+ *') THEN TRY_CAST(f[1] AS BIGINT) END AS personId,
       f[2] AS id, f[3] AS name, f[4] AS "character", f[5] AS role
FROM records
