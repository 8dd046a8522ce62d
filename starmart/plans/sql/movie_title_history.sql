, compared AS (
  SELECT *, lag(title) OVER w AS old_title, lag(year_of_release) OVER w AS old_year, row_number() OVER w AS n
  FROM movie_extract WHERE movie_id IS NOT NULL WINDOW w AS (PARTITION BY movie_id ORDER BY line_no)
), opened AS (
  SELECT * FROM compared WHERE n = 1 OR title <> old_title OR year_of_release <> old_year
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, title, year_of_release,
       line_no AS from_line, lead(line_no) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY movie_id ORDER BY line_no)
