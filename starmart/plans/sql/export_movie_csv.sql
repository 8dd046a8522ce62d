SELECT row_number() OVER (ORDER BY line_no) AS line_no,
       CAST(movie_id AS VARCHAR) || ',' || CAST(year_of_release AS VARCHAR) || ',"'
       || replace(title, '"', '""') || '"' AS text
FROM movie_extract
