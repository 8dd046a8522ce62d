SELECT year, month, n AS total_ratings,
       CAST(CAST((20000 * s + n) // (2 * n) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating,
       active_users, rated_movies
FROM (SELECT d.year, d.month, COUNT(*) AS n, SUM(f.rating_value) AS s,
             COUNT(DISTINCT f.customer_id) AS active_users, COUNT(DISTINCT f.movie_id) AS rated_movies
      FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key GROUP BY d.year, d.month)
