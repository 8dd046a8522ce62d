, firsts AS (
  SELECT file_idx, min(receipt_id) AS receipt_id FROM file_receipts GROUP BY file_idx
), delivered AS (
  SELECT f.receipt_id, l.line_no, l.line FROM rating_lines l JOIN firsts f ON f.file_idx = l.file_idx
  UNION ALL
  SELECT receipt_id, line_no, line FROM redelivered_lines
), content AS (
  -- The bytes of a Latin-1 text, written character by character in hex.
  SELECT receipt_id, unhex(string_agg(
           array_to_string(list_transform(string_split(line, ''), lambda c: CASE WHEN c = '' THEN ''
             ELSE printf('%02X', unicode(c)) END), '') || '0A', '' ORDER BY line_no)) AS bytes
  FROM delivered GROUP BY receipt_id
), checked AS (
  SELECT r.receipt_id, r.file_idx, coalesce(octet_length(c.bytes), 0) AS actual_bytes,
         md5(coalesce(c.bytes, ''::BLOB)) AS actual_md5, r.size_bytes, r.md5
  FROM file_receipts r LEFT JOIN content c ON c.receipt_id = r.receipt_id
)
SELECT receipt_id, file_idx, actual_bytes, actual_md5,
       coalesce(size_bytes = actual_bytes, true) AND coalesce(lower(md5) = actual_md5, true) AS intact,
       nullif(min(receipt_id) OVER (PARTITION BY file_idx, actual_bytes, actual_md5), receipt_id) AS copy_of
FROM checked
