, months AS (
  SELECT DISTINCT customer_id, date_trunc('month', d.full_date)::DATE AS m
  FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
), cohorts AS (
  SELECT customer_id, min(m) AS first FROM months GROUP BY customer_id
)
SELECT CAST(year(c.first) AS SMALLINT) AS year, CAST(month(c.first) AS TINYINT) AS month,
       count(*) FILTER (WHERE a.m = c.first) AS customers,
       count(*) FILTER (WHERE a.m = c.first + INTERVAL 3 MONTH) AS active_3,
       count(*) FILTER (WHERE a.m = c.first + INTERVAL 6 MONTH) AS active_6,
       count(*) FILTER (WHERE a.m = c.first + INTERVAL 12 MONTH) AS active_12
FROM cohorts c JOIN months a ON a.customer_id = c.customer_id
GROUP BY c.first
