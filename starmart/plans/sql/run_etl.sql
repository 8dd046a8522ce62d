SELECT 'dim_pelicula' AS "table", COUNT(*) AS rows FROM movie_extract
UNION ALL SELECT 'dim_usuario', COUNT(DISTINCT customer_id) FROM staging WHERE seq <= 1000000
UNION ALL SELECT 'dim_fecha', COUNT(DISTINCT full_date) FROM staging_dated WHERE seq <= 1000000
UNION ALL SELECT 'fact_rating', COUNT(*) FROM fact_extract WHERE seq <= 1000000
