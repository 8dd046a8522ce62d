SELECT line_no, movie_id, left(title, 255) AS title, length(title) > 255 AS truncated
FROM movie_extract
