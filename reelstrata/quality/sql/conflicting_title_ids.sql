SELECT id, count(*) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
           CASE WHEN count(DISTINCT [type]) > 1 THEN 'type' END,
           CASE WHEN count(DISTINCT [description]) > 1 THEN 'description' END,
           CASE WHEN count(DISTINCT [releaseYear]) > 1 THEN 'release_year' END,
           CASE WHEN count(DISTINCT [ageCertification]) > 1 THEN 'age_certification' END,
           CASE WHEN count(DISTINCT [runtime]) > 1 THEN 'runtime' END,
           CASE WHEN count(DISTINCT [genres]) > 1 THEN 'genres' END,
           CASE WHEN count(DISTINCT [productionCountries]) > 1 THEN 'production_countries' END,
           CASE WHEN count(DISTINCT [seasons]) > 1 THEN 'seasons' END,
           CASE WHEN count(DISTINCT [imdbId]) > 1 THEN 'imdb_id' END,
           CASE WHEN count(DISTINCT [imdbScore]) > 1 THEN 'imdb_score' END,
           CASE WHEN count(DISTINCT [imdbVotes]) > 1 THEN 'imdb_votes' END,
           CASE WHEN count(DISTINCT [tmdbPopularity]) > 1 THEN 'tmdb_popularity' END,
           CASE WHEN count(DISTINCT [tmdbScore]) > 1 THEN 'tmdb_score' END) AS differing
FROM @silver_titles
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
