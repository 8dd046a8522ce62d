SELECT full_date, daily_ratings,
       CAST(SUM(daily_ratings) OVER (ORDER BY full_date) AS BIGINT) AS cumulative_ratings
FROM (SELECT d.full_date, COUNT(*) AS daily_ratings
      FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key GROUP BY d.full_date)
