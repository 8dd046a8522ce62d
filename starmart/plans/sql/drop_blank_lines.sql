SELECT file_idx, line_no, text FROM bulk_text WHERE text <> ''
