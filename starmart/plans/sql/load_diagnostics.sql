SELECT outcome, COUNT(*) AS rows
FROM (SELECT CASE WHEN early IS NOT NULL THEN early
                  WHEN row_number() OVER (PARTITION BY customer_id, movie_id, date_key, early IS NULL
                                          ORDER BY seq) = 1 THEN 'loaded'
                  ELSE 'rejected_duplicate_key' END AS outcome
      FROM (SELECT *, CASE WHEN movie_id IS NULL THEN 'no_movie'
                           WHEN full_date IS NULL THEN 'invalid_date'
                           WHEN NOT (rating BETWEEN 1 AND 5) THEN 'rejected_range' END AS early,
                      CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key
            FROM staging_dated WHERE seq <= 1000000))
GROUP BY outcome
