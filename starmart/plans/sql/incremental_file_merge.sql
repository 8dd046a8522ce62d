SELECT customer_id, movie_id, date_key, CAST(rating_value AS TINYINT) AS rating_value
FROM merge_ranked WHERE rn = 1
