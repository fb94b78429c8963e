SELECT * FROM @film_director
