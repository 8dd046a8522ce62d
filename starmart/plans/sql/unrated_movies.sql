SELECT movie_id, title, year_of_release FROM dim_pelicula
WHERE movie_id NOT IN (SELECT movie_id FROM fact_rating)
