SELECT DISTINCT person_id AS personId, trim(id, ' ') AS id, trim(name, ' ') AS name,
       trim("character", ' ') AS "character", trim(role, ' ') AS role
FROM catalog_credits
