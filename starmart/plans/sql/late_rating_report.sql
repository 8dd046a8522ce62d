SELECT f.file_idx, f.arrived_at, COUNT(c.file_idx) AS ratings,
       COUNT(*) FILTER (WHERE date_diff('day', c.full_date, CAST(f.arrived_at AS DATE)) > 30) AS late_ratings,
       MIN(c.full_date) AS oldest_date
FROM files f LEFT JOIN delta_cand c ON c.file_idx = f.file_idx
WHERE f.kind = 'delta'
GROUP BY f.file_idx, f.arrived_at
