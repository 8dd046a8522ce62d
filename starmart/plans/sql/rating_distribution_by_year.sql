SELECT year, rating_value, cantidad,
       CAST(CAST((20000 * cantidad + t) // (2 * t) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS porcentaje
FROM (SELECT d.year, f.rating_value, COUNT(*) AS cantidad,
             SUM(COUNT(*)) OVER (PARTITION BY d.year) AS t
      FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
      GROUP BY d.year, f.rating_value)
