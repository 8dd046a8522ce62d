SELECT seq, customer_id, movie_id, date_key, rating_value, kept_seq, kept_rating
FROM (SELECT *, first_value(seq) OVER w AS kept_seq, first_value(rating_value) OVER w AS kept_rating,
             row_number() OVER (PARTITION BY customer_id, movie_id, date_key ORDER BY seq) AS rn
      FROM fact_extract WHERE rating_value BETWEEN 1 AND 5
      WINDOW w AS (PARTITION BY customer_id, movie_id, date_key ORDER BY seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE rn > 1
