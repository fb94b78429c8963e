SELECT changedAt::DATE AS day, count(*) AS changes, count(*) FILTER (deleted) AS deletes, count(DISTINCT id) AS titles,
       count(*) FILTER (receivedAt > changedAt + INTERVAL 24 HOURS) AS lateChanges
FROM @cleaned_changes
GROUP BY ALL
