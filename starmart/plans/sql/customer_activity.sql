SELECT u.customer_id, COALESCE(a.n, 0) AS total_ratings,
       CASE WHEN a.n > 0 THEN CAST(CAST((20000 * a.s + a.n) // (2 * a.n) AS DOUBLE) / 10000 AS DECIMAL(7,4)) END AS avg_rating,
       COALESCE(a.m, 0) AS distinct_movies, a.first_date, a.last_date
FROM dim_usuario u
LEFT JOIN (SELECT f.customer_id, COUNT(*) AS n, SUM(f.rating_value) AS s, COUNT(DISTINCT f.movie_id) AS m,
                  MIN(d.full_date) AS first_date, MAX(d.full_date) AS last_date
           FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
           GROUP BY f.customer_id) a ON a.customer_id = u.customer_id
