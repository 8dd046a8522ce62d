SELECT 'Dimensión Película' AS tabla, COUNT(*) AS registros FROM dim_pelicula
UNION ALL SELECT 'Dimensión Usuario', COUNT(*) FROM dim_usuario
UNION ALL SELECT 'Dimensión Fecha', COUNT(*) FROM dim_fecha
UNION ALL SELECT 'Tabla Hechos Rating', COUNT(*) FROM fact_rating
