SELECT CAST(d AS DATE) AS missing_date
FROM (SELECT unnest(generate_series(MIN(full_date), MAX(full_date), INTERVAL 1 DAY)) AS d FROM dim_fecha)
WHERE CAST(d AS DATE) NOT IN (SELECT full_date FROM dim_fecha)
