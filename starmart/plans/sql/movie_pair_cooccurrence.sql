SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS co_raters
FROM (SELECT DISTINCT f.customer_id, f.movie_id FROM fact_rating f
      JOIN dim_pelicula p ON p.movie_id = f.movie_id) a
JOIN (SELECT DISTINCT f.customer_id, f.movie_id FROM fact_rating f
      JOIN dim_pelicula p ON p.movie_id = f.movie_id) b
  ON a.customer_id = b.customer_id AND a.movie_id < b.movie_id
GROUP BY a.movie_id, b.movie_id
HAVING COUNT(*) >= 25
