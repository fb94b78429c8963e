WITH parsed AS (
    SELECT movieLink, fileYear, runtime,
           [regexp_extract(x, '^([^0-9 ]+)([0-9][0-9,]*)(?: \(estimated\))?$', ['mark', 'digits'])
            FOR x IN [budget, grossWorldwide, grossUsCanada, openingWeekendUsd]] AS money,
           [TRY_CAST(replace(m.digits, ',', '') AS BIGINT) FOR m IN money] AS amounts
    FROM @silver_ratings
)
SELECT DISTINCT movieLink, fileYear,
       CASE WHEN regexp_full_match(runtime, '\d+h|\d+m|\d+h ?\d+m')
            THEN TRY_CAST(coalesce(TRY_CAST(regexp_extract(runtime, '(\d+)h', 1) AS DOUBLE), 0) * 60
                          + coalesce(TRY_CAST(regexp_extract(runtime, '(\d+)m', 1) AS DOUBLE), 0) AS INT)
       END AS runtimeMinutes,
       nullif(money[1].mark, '') AS budgetCurrency, amounts[1] AS budgetAmount,
       CASE money[2].mark WHEN '$' THEN amounts[2] END AS grossWorldwide,
       CASE money[3].mark WHEN '$' THEN amounts[3] END AS grossUsCanada,
       CASE money[4].mark WHEN '$' THEN amounts[4] END AS openingWeekendUsd
FROM parsed
