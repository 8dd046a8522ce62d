SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, total_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, total_ratings, avg_rating
FROM (SELECT a.movie_id, p.title, a.total_ratings,
             CAST(CAST((20000 * a.s + a.total_ratings) // (2 * a.total_ratings) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating
      FROM (SELECT movie_id, COUNT(*) AS total_ratings, SUM(rating_value) AS s
            FROM fact_rating GROUP BY movie_id HAVING COUNT(*) >= 100) a
      JOIN dim_pelicula p ON p.movie_id = a.movie_id)
ORDER BY rank
LIMIT 10
