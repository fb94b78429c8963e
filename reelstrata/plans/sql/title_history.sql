WITH counting AS (
    FROM @cleaned_changes QUALIFY row_number() OVER (PARTITION BY id, changedAt ORDER BY changeId DESC) = 1
)
SELECT id, changedAt AS validFrom, lead(changedAt) OVER (PARTITION BY id ORDER BY changedAt) AS validTo, changeId,
       title, ageCertification, imdbScore
FROM counting
QUALIFY NOT deleted
