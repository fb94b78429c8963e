SELECT DISTINCT * EXCLUDE (allVotes) FROM @cleaned_ratings WHERE TRY_CAST(fileYear AS INT) BETWEEN 2010 AND 2025
