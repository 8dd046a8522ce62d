SELECT line_no, text FROM title_decoded
