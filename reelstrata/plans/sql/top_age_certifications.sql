SELECT ageCertification, count(*) AS Movies FROM @winning_rows
GROUP BY ALL HAVING ageCertification IS NOT NULL ORDER BY Movies DESC, ageCertification LIMIT 10
