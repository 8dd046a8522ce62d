SELECT date_key, COUNT(*) AS total_ratings, CAST(SUM(rating_value) AS BIGINT) AS rating_sum
FROM merge_ranked WHERE rn = 1 GROUP BY date_key
