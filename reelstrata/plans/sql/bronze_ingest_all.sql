SELECT dataset, CASE WHEN dataset NOT IN ('titles', 'credits') THEN fileYear END AS fileYear, count(*) AS rowCount
FROM @landed_records
WHERE recordNumber > 0
GROUP BY 1, 2
