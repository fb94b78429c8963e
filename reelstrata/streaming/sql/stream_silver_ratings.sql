SELECT * FROM @silver_ratings
