-- The raw catalogue once each id's latest change has taken effect.
WITH latest AS (
    FROM title_changes
    QUALIFY row_number() OVER (PARTITION BY trim(id, ' ') ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.* FROM catalog_titles t ANTI JOIN latest c ON trim(t.id, ' ') = trim(c.id, ' ')
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, received_at, deleted) FROM latest WHERE NOT deleted
