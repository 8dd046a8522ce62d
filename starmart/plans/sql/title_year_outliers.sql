SELECT p.movie_id, p.title, p.year_of_release, min(d.full_date) AS first_date
FROM dim_pelicula p JOIN fact_rating f ON f.movie_id = p.movie_id JOIN dim_fecha d ON d.date_key = f.date_key
GROUP BY p.movie_id, p.title, p.year_of_release
HAVING year(min(d.full_date)) < p.year_of_release
