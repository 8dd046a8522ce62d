SELECT DISTINCT customer_id FROM staging WHERE seq <= 1000000
