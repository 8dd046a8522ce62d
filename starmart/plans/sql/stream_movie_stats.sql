SELECT movie_id, COUNT(*) AS total_ratings,
       CAST(CAST((20000 * SUM(rating_value) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating
FROM merge_ranked WHERE rn = 1 GROUP BY movie_id
