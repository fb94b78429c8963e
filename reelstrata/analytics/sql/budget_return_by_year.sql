WITH parsed AS (
    SELECT *, [TRY_CAST(replace(regexp_extract(x, '^\$([0-9][0-9,]*)(?: \(estimated\))?$', 1), ',', '') AS BIGINT)
               FOR x IN [budget, grossWorldwide]] AS dollars
    FROM @identified_ratings
), films AS (
    SELECT releaseYear, dollars[1] AS cost, dollars[2] AS gross
    FROM parsed
    WHERE cost > 0 AND gross IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imdbId ORDER BY fileYear DESC, gross DESC, cost DESC, releaseYear) = 1
)
SELECT releaseYear, count(*) AS films, count(*) FILTER (gross > cost) AS aboveBudget,
       sum(gross) / sum(cost) AS grossPerBudgetDollar
FROM films
GROUP BY ALL
