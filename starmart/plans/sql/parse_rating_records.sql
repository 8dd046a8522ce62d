SELECT file_idx, line_no, CAST(trim(p[1], (SELECT c FROM ws)) AS INTEGER) AS customer_id,
       CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) AS rating, p[3] AS date
FROM (SELECT file_idx, line_no, string_split(text, ',') AS p
      FROM all_text WHERE text <> '' AND NOT text LIKE '%:')
WHERE len(p) = 3
  AND regexp_full_match(trim(p[1], (SELECT c FROM ws)), '[+-]?[0-9]+')
  AND regexp_full_match(trim(p[2], (SELECT c FROM ws)), '[+-]?[0-9]+')
  AND TRY_CAST(trim(p[1], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL
  AND TRY_CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL
