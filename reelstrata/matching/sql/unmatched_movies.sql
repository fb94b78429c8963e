SELECT DISTINCT id, ratingsKey AS imdbId,
       CASE WHEN ratingsKey IS NULL THEN 'no_id'
            WHEN ratingsKey IN (SELECT imdbId FROM @cleaned_ratings) THEN 'outside_years'
            ELSE 'unknown_id' END AS reason
FROM @catalog_movies m ANTI JOIN @silver_ratings r ON m.ratingsKey = r.imdbId
WHERE id IS NOT NULL
