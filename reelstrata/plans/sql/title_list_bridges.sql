WITH lists AS (
    SELECT id, unnest(['genre', 'country']) AS kind, unnest([genres, productionCountries]) AS list
    FROM @silver_titles WHERE id IS NOT NULL
), kept AS (
    SELECT id, kind, [trim(x, ' ') FOR x IN regexp_extract_all(list, '''([^'']*)''', 1) IF trim(x, ' ') <> ''] AS items
    FROM lists
)
SELECT id, kind, item, min(place)::INT AS "position"
FROM (SELECT id, kind, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM kept)
GROUP BY ALL
