SELECT year_of_release, movies, n AS total_ratings, CAST(CAST((20000 * s + n) // (2 * n) AS DOUBLE) / 10000 AS DECIMAL(7,4)) AS avg_rating
FROM (SELECT p.year_of_release, COUNT(DISTINCT f.movie_id) AS movies, COUNT(*) AS n,
             SUM(f.rating_value) AS s
      FROM fact_rating f JOIN dim_pelicula p ON p.movie_id = f.movie_id
      GROUP BY p.year_of_release)
