SELECT path, dataset, fileYear, strlen(content) AS sizeBytes FROM @landed_files WHERE lower(path) LIKE '%.csv'
