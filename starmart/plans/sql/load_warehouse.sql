SELECT table_name, outcome, COUNT(*) AS rows FROM (
  SELECT 'dim_pelicula' AS table_name,
         CASE WHEN movie_id IS NULL THEN 'rejected_null'
              WHEN row_number() OVER (PARTITION BY movie_id, movie_id IS NULL ORDER BY line_no) = 1 THEN 'loaded'
              ELSE 'rejected_duplicate_key' END AS outcome
  FROM movie_extract
  UNION ALL
  SELECT 'dim_usuario', 'loaded' FROM (SELECT DISTINCT customer_id FROM staging WHERE seq <= 1000000)
  UNION ALL
  SELECT 'dim_fecha', 'loaded' FROM (SELECT DISTINCT full_date FROM staging_dated
                                     WHERE seq <= 1000000 AND full_date IS NOT NULL)
  UNION ALL
  SELECT 'fact_rating',
         CASE WHEN NOT (rating_value BETWEEN 1 AND 5) THEN 'rejected_range'
              WHEN row_number() OVER (PARTITION BY customer_id, movie_id, date_key, rating_value BETWEEN 1 AND 5
                                      ORDER BY seq) = 1 THEN 'loaded'
              ELSE 'rejected_duplicate_key' END
  FROM fact_extract WHERE seq <= 1000000)
GROUP BY table_name, outcome
