SELECT movie_id,
       COUNT(*) FILTER (WHERE rating_value = 1) AS stars_1,
       COUNT(*) FILTER (WHERE rating_value = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating_value = 3) AS stars_3,
       COUNT(*) FILTER (WHERE rating_value = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating_value = 5) AS stars_5
FROM fact_rating GROUP BY movie_id
