SELECT DISTINCT * EXCLUDE (changeId, changedAt, receivedAt, deleted)
FROM @cleaned_title_versions
WHERE changeId IS NULL
