SELECT movie_id, COUNT(*) AS total_ratings,
       CAST(quantile_disc(rating_value, 0.5) AS TINYINT) AS median_rating
FROM fact_rating GROUP BY movie_id
