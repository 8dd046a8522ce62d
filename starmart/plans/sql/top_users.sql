SELECT customer_id, total_calificaciones,
       CAST(CAST((20000 * s + total_calificaciones) // (2 * total_calificaciones) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS rating_promedio
FROM (SELECT customer_id, COUNT(*) AS total_calificaciones, SUM(rating_value) AS s
      FROM fact_rating GROUP BY customer_id)
ORDER BY total_calificaciones DESC, customer_id
LIMIT 10
