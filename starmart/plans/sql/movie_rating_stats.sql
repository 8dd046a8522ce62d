SELECT a.movie_id, p.title, p.year_of_release, a.total_ratings,
       CAST(CAST((20000 * a.s + a.total_ratings) // (2 * a.total_ratings) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating
FROM (SELECT movie_id, COUNT(*) AS total_ratings, SUM(rating_value) AS s
      FROM fact_rating GROUP BY movie_id) a
LEFT JOIN dim_pelicula p ON p.movie_id = a.movie_id
