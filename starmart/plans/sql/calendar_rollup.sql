SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, COUNT(*) AS total_ratings,
       CAST(CAST((20000 * SUM(rating_value) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating
FROM (SELECT d.year, d.quarter, d.month, f.rating_value
      FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key)
GROUP BY ROLLUP (year, quarter, month)
