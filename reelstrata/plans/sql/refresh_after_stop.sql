WITH accounts AS @silver_clean_all
SELECT 'bronze' AS layer, dataset, rowsIn AS rowCount FROM accounts
UNION ALL SELECT 'silver', dataset, rowsOut FROM accounts
UNION ALL SELECT 'gold', 'movies', count(*) FROM @winning_rows
