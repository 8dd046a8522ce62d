SELECT file_idx, line_no, movie_id FROM carried WHERE NOT is_header
