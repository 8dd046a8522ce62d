SELECT f.movie_id, MIN(d.full_date) AS first_date, MAX(d.full_date) AS last_date,
       COUNT(DISTINCT f.date_key) AS active_days
FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
GROUP BY f.movie_id
