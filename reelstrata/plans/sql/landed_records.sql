-- Every record of the datasets' files, the header as number 0, with its fields as written (raw) and unquoted (f).
WITH split AS (
    SELECT path, dataset, fileYear, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM @landed_files WHERE dataset IS NOT NULL
), numbered AS (
    SELECT path, dataset, fileYear, generate_subscripts(records, 1) - 1 AS recordNumber,
           regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1) AS raw
    FROM split
)
SELECT *, [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '') FOR x IN raw] AS f
FROM numbered
