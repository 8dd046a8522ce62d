SELECT seq, customer_id, movie_id, date_key, rating_value FROM fact_extract WHERE seq <= 1000000
