SELECT 'dim_pelicula' AS table_name, COUNT(*) AS rows FROM dim_pelicula
UNION ALL SELECT 'dim_usuario', COUNT(*) FROM dim_usuario
UNION ALL SELECT 'dim_fecha', COUNT(*) FROM dim_fecha
UNION ALL SELECT 'fact_rating', COUNT(*) FROM fact_rating
