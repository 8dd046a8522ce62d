SELECT year, total_ratings,
       CAST(CAST((20000 * s + total_ratings) // (2 * total_ratings) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating,
       usuarios_activos, peliculas_calificadas
FROM (SELECT d.year, COUNT(*) AS total_ratings, SUM(f.rating_value) AS s,
             COUNT(DISTINCT f.customer_id) AS usuarios_activos,
             COUNT(DISTINCT f.movie_id) AS peliculas_calificadas
      FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
      GROUP BY d.year)
ORDER BY year
