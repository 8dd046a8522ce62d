SELECT file_idx, line_no, customer_id, movie_id, date_key, rating_value, kept_rating
FROM merge_ranked WHERE src = 1 AND rn > 1 AND rating_value <> kept_rating
