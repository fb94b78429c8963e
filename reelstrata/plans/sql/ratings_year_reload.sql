SELECT fileYear, count(*) AS rowCount, count(DISTINCT nullif(imdbId, '')) AS films, sum(imdbVotes)::BIGINT AS totalVotes
FROM @silver_ratings
GROUP BY ALL
