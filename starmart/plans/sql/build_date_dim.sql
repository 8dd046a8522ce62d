SELECT DISTINCT
       CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date,
       CAST(year(full_date) AS SMALLINT) AS year,
       CAST(quarter(full_date) AS TINYINT) AS quarter,
       CAST(month(full_date) AS TINYINT) AS month,
       CAST(day(full_date) AS TINYINT) AS day,
       CAST(weekofyear(full_date) AS TINYINT) AS week_of_year
FROM staging_dated WHERE full_date IS NOT NULL AND seq <= 1000000
