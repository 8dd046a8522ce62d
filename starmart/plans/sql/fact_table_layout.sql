SELECT customer_id, movie_id, date_key, rating_value FROM fact_rating
WHERE date_key BETWEEN 20050101 AND 20050131
