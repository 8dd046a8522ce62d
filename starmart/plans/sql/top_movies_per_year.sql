SELECT year, CAST(rank AS INTEGER) AS rank, movie_id, title, total_ratings, avg_rating
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY avg_rating DESC, total_ratings DESC,
                                   movie_id) AS rank
      FROM (SELECT d.year, f.movie_id, p.title, COUNT(*) AS total_ratings,
                   CAST(CAST((20000 * SUM(f.rating_value) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10000
                        AS DECIMAL(7,4)) AS avg_rating
            FROM fact_rating f JOIN dim_fecha d ON d.date_key = f.date_key
                 JOIN dim_pelicula p ON p.movie_id = f.movie_id
            GROUP BY d.year, f.movie_id, p.title))
WHERE rank <= 10
