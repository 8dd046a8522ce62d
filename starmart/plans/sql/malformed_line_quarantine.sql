SELECT file_idx, line_no, line,
       CASE WHEN len(p) <> 3 THEN 'field_count' ELSE 'not_integer' END AS reason
FROM (SELECT *, string_split(text, ',') AS p FROM all_text WHERE text <> '' AND NOT text LIKE '%:')
WHERE NOT (len(p) = 3
           AND regexp_full_match(trim(p[1], (SELECT c FROM ws)), '[+-]?[0-9]+')
           AND regexp_full_match(trim(p[2], (SELECT c FROM ws)), '[+-]?[0-9]+')
           AND TRY_CAST(trim(p[1], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL
           AND TRY_CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL)
