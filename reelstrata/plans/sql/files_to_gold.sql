-- Gold, with the landed records in the place of the exports.
WITH catalog_titles(id, title, type, description, release_year, age_certification, runtime, genres,
                    production_countries, seasons, imdb_id, imdb_score, imdb_votes, tmdb_popularity, tmdb_score)
         AS @bronze_catalog_titles,
     catalog_credits(person_id, id, name, "character", role) AS @bronze_catalog_credits,
     ratings_merged(title, movie_link, year, duration, mpa, rating, votes, budget, grossworldwwide, gross_us_canada,
                    opening_weekend_usd, file_year, file_path) AS @merged_records
SELECT * FROM @gold_movies
