SELECT seq, customer_id, movie_id, date_key, rating_value
FROM fact_extract WHERE NOT (rating_value BETWEEN 1 AND 5)
