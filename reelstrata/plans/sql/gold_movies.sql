SELECT title, description, releaseYear, ageCertification, runtime, genres, productionCountries, movieLink, imdbScore,
       imdbVotes, tmdbPopularity, tmdbScore, director
FROM @winning_rows w LEFT JOIN @film_director d ON w.id = d.id
