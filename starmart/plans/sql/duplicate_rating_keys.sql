SELECT customer_id, movie_id, date_key, COUNT(*) AS copies,
       COUNT(DISTINCT rating_value) AS distinct_stars, arg_min(rating_value, seq) AS first_rating
FROM fact_extract WHERE rating_value BETWEEN 1 AND 5
GROUP BY customer_id, movie_id, date_key HAVING COUNT(*) >= 2
