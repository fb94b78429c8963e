-- The records of the merged ratings files, each with its file's path.
SELECT f[1] AS title, f[2] AS movieLink, f[3] AS year, f[4] AS duration, f[5] AS mpa, f[6] AS rating, f[7] AS votes,
       f[8] AS budget, f[9] AS grossworldwwide, f[10] AS grossUsCanada, f[11] AS openingWeekendUsd, fileYear, path
FROM @landed_records
WHERE dataset = 'merged' AND recordNumber > 0
