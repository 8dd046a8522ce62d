SELECT movie_id, year, total_ratings,
       CAST(CAST((20000 * s + total_ratings) // (2 * total_ratings) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating
FROM (SELECT f.movie_id, d.year, COUNT(*) AS total_ratings, SUM(f.rating_value) AS s
      FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
      GROUP BY f.movie_id, d.year)
