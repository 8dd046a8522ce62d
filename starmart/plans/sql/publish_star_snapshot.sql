SELECT 'dim_pelicula' AS table_name, COUNT(*) AS rows, 1 AS snapshot FROM dim_pelicula
UNION ALL SELECT 'dim_usuario', COUNT(*), 1 FROM dim_usuario
UNION ALL SELECT 'dim_fecha', COUNT(*), 1 FROM dim_fecha
UNION ALL SELECT 'fact_rating', COUNT(*), 1 FROM fact_rating
