SELECT file_idx, line_no, CASE WHEN is_header THEN 'header' ELSE 'rating' END AS kind, header_id
FROM classified
