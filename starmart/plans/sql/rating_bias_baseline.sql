SELECT 'global' AS entity, 0 AS id, (SELECT AVG(rating_value) FROM fact_rating) AS bias,
       (SELECT COUNT(*) FROM fact_rating) AS n
UNION ALL
SELECT 'movie', movie_id, SUM(rating_value - (SELECT AVG(rating_value) FROM fact_rating)) / (25 + COUNT(*)),
       COUNT(*)
FROM fact_rating GROUP BY movie_id
UNION ALL
SELECT 'customer', f.customer_id,
       SUM(f.rating_value - (SELECT AVG(rating_value) FROM fact_rating) - m.b) / (10 + COUNT(*)), COUNT(*)
FROM fact_rating f
JOIN (SELECT movie_id, SUM(rating_value - (SELECT AVG(rating_value) FROM fact_rating)) / (25 + COUNT(*)) AS b
      FROM fact_rating GROUP BY movie_id) m ON m.movie_id = f.movie_id
GROUP BY f.customer_id
