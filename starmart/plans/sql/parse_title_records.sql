SELECT line_no, movie_id, year_text, title FROM movie_extract
