SELECT rating_value, cantidad,
       CAST(CAST((20000 * cantidad + t) // (2 * t) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS porcentaje
FROM (SELECT rating_value, COUNT(*) AS cantidad, (SELECT COUNT(*) FROM fact_rating) AS t
      FROM fact_rating GROUP BY rating_value)
ORDER BY rating_value
