SELECT seq, file_idx, line_no
FROM (SELECT row_number() OVER (ORDER BY file_idx, line_no) AS seq, file_idx, line_no
      FROM carried WHERE NOT is_header)
WHERE seq <= 1000000
