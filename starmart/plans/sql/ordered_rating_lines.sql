SELECT row_number() OVER (ORDER BY file_idx, line_no) AS pos, file_idx, line_no, line
FROM bulk_text
