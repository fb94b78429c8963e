-- The merged ratings in their declared columns, filled by what the header of each file names.
WITH records AS (FROM @landed_records WHERE dataset = 'merged'),
headers AS (
    SELECT path, [regexp_replace(lower(x), '[^\pL\pN]', '', 'g') FOR x IN f] AS names
    FROM records WHERE recordNumber = 0
), aligned AS (
    SELECT fileYear,
           [f[list_position(names, x)]
            FOR x IN ['title', 'movielink', 'year', 'duration', 'mpa', 'rating', 'votes', 'budget', 'grossworldwwide',
                      'grossuscanada', 'openingweekendusd']] AS f
    FROM records JOIN headers USING (path)
    WHERE recordNumber > 0
)
SELECT f[1] AS title, f[2] AS movieLink, f[3] AS year, f[4] AS duration, f[5] AS mpa, f[6] AS rating, f[7] AS votes,
       f[8] AS budget, f[9] AS grossworldwwide, f[10] AS grossUsCanada, f[11] AS openingWeekendUsd, fileYear
FROM aligned
