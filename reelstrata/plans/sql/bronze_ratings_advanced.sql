SELECT f[1] AS movieLink, f[2] AS budget, f[3] AS grossworldwwide, f[4] AS grossUsCanada, f[5] AS openingWeekendUsd,
       fileYear
FROM @landed_records
WHERE dataset = 'advanced' AND recordNumber > 0
