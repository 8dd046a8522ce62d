, listed AS (
  SELECT a.file_idx, a.line_no, a.text, string_split(a.text, ',') AS p,
         last_value(CASE WHEN a.text LIKE '%:' THEN
                      TRY_CAST(trim(left(a.text, length(a.text) - 1), (SELECT c FROM ws)) AS INTEGER) END
                    IGNORE NULLS)
           OVER (PARTITION BY a.file_idx ORDER BY a.line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS movie_id
  FROM all_text a WHERE a.text <> ''
), fields AS (
  SELECT *, trim(p[1], (SELECT c FROM ws)) AS c1, trim(p[2], (SELECT c FROM ws)) AS c2
  FROM listed WHERE NOT text LIKE '%:' AND len(p) = 3
)
SELECT row_number() OVER (ORDER BY file_idx, line_no) AS seq, movie_id,
       CAST(c1 AS INTEGER) AS customer_id, CAST(c2 AS INTEGER) AS rating, p[3] AS date
FROM fields WHERE regexp_full_match(c1, '[+-]?[0-9]+') AND regexp_full_match(c2, '[+-]?[0-9]+')
