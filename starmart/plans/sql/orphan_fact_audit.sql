SELECT 'movie_id' AS fk, COUNT(*) AS orphan_rows, COUNT(DISTINCT movie_id) AS orphan_values
FROM fact_rating WHERE movie_id NOT IN (SELECT movie_id FROM dim_pelicula)
UNION ALL
SELECT 'customer_id', COUNT(*), COUNT(DISTINCT customer_id)
FROM fact_rating WHERE customer_id NOT IN (SELECT customer_id FROM dim_usuario)
UNION ALL
SELECT 'date_key', COUNT(*), COUNT(DISTINCT date_key)
FROM fact_rating WHERE date_key NOT IN (SELECT date_key FROM dim_fecha)
