SELECT releaseYear, count(*) AS Movies, count(fileYear) AS linked,
       count(*) FILTER (imdbRatingSource = 'imdb') AS scoreFromRatings,
       count(imdbScore) FILTER (imdbRatingSource <> 'imdb') AS scoreFromCatalog, count(*) - count(imdbScore) AS unscored
FROM @winning_rows
GROUP BY ALL
