SELECT seq, movie_id, customer_id, rating, date FROM staging WHERE seq <= 1000000
