SELECT movie_id, title, year_of_release FROM movie_extract
