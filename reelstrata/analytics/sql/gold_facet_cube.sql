SELECT grouping(releaseYear) = 0 AS byYear, grouping(ageCertification) = 0 AS byCertification,
       grouping(scoreBand) = 0 AS byScore, releaseYear, ageCertification, scoreBand, count(*) AS Movies,
       avg(imdbScore) AS avgScore
FROM (SELECT *, TRY_CAST(floor(imdbScore) AS INT) AS scoreBand FROM @winning_rows)
GROUP BY CUBE (releaseYear, ageCertification, scoreBand)
HAVING count(*) > 0
