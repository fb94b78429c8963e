WITH records AS @landed_records
SELECT r.path, r.recordNumber, r.dataset, len(h.f)::INT AS expectedFields, len(r.f)::INT AS foundFields,
       r.f[1] AS firstField
FROM records r JOIN records h ON r.path = h.path AND h.recordNumber = 0
WHERE len(r.f) <> len(h.f)
