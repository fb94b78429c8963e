SELECT DISTINCT * FROM @cleaned_title_versions WHERE changeId IS NOT NULL
