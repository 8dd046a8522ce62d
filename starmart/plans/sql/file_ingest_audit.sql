SELECT f.file_idx, f.file_name, f.kind,
       COALESCE(a.lines, 0) AS lines, COALESCE(a.blank_lines, 0) AS blank_lines,
       COALESCE(a.header_lines, 0) AS header_lines, COALESCE(a.rating_lines, 0) AS rating_lines,
       COALESCE(a.malformed_lines, 0) AS malformed_lines,
       COALESCE(a.headerless_ratings, 0) AS headerless_ratings,
       COALESCE(a.invalid_dates, 0) AS invalid_dates, COALESCE(a.out_of_range, 0) AS out_of_range
FROM files f LEFT JOIN (
  SELECT file_idx, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE text = '') AS blank_lines,
         COUNT(*) FILTER (WHERE text LIKE '%:') AS header_lines,
         COUNT(*) FILTER (WHERE is_rating) AS rating_lines,
         COUNT(*) FILTER (WHERE is_rating AND NOT ok) AS malformed_lines,
         COUNT(*) FILTER (WHERE is_rating AND (first_header IS NULL OR line_no < first_header)) AS headerless_ratings,
         COUNT(*) FILTER (WHERE is_rating AND ok AND NOT (regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                        AND TRY_CAST(p[3] AS DATE) IS NOT NULL)) AS invalid_dates,
         COUNT(*) FILTER (WHERE is_rating AND ok AND NOT (TRY_CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) BETWEEN 1 AND 5)) AS out_of_range
  FROM (SELECT *, text <> '' AND NOT text LIKE '%:' AS is_rating,
               len(p) = 3
               AND regexp_full_match(trim(p[1], (SELECT c FROM ws)), '[+-]?[0-9]+')
               AND regexp_full_match(trim(p[2], (SELECT c FROM ws)), '[+-]?[0-9]+')
               AND TRY_CAST(trim(p[1], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL
               AND TRY_CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL AS ok,
               MIN(CASE WHEN text LIKE '%:' THEN line_no END) OVER (PARTITION BY file_idx) AS first_header
        FROM (SELECT *, string_split(text, ',') AS p FROM all_text))
  GROUP BY file_idx) a ON a.file_idx = f.file_idx
