SELECT seq, customer_id, movie_id, date_key, rating_value
FROM fact_extract QUALIFY row_number() OVER (ORDER BY seq) <= 1000000
