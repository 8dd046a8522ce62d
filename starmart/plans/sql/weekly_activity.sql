SELECT d.year, d.week_of_year, COUNT(*) AS total_ratings, COUNT(DISTINCT f.customer_id) AS active_users
FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key GROUP BY d.year, d.week_of_year
