SELECT * EXCLUDE (path) FROM @merged_records
