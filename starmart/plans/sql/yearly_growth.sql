SELECT a.year, a.n AS total_ratings, b.n AS prev_total,
       CAST(CASE WHEN b.n IS NOT NULL THEN
            round(CAST(a.n - b.n AS DECIMAL(38,6)) * 100 / b.n, 2) END AS DECIMAL(9,2)) AS growth_pct
FROM (SELECT d.year, COUNT(*) AS n FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
      GROUP BY d.year) a
LEFT JOIN (SELECT d.year, COUNT(*) AS n FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
           GROUP BY d.year) b ON b.year = a.year - 1
