SELECT f[1] AS title, f[2] AS movieLink, f[3] AS year, f[4] AS duration, f[5] AS mpa, f[6] AS rating, f[7] AS votes,
       fileYear
FROM @landed_records
WHERE dataset = 'movies' AND recordNumber > 0
