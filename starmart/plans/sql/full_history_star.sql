-- The full-history star (no row cap) from the raw tables rating_files, rating_lines
-- and title_lines, as common table expressions that the report queries build on.
-- ws: the white space Python's str.strip() removes; whole-file windows are fine here
-- because this SQL only checks results on small tables.
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
      || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
      || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
      || chr(8287) || chr(12288) AS c
),
files AS (
  SELECT DISTINCT file_idx, file_name, kind, arrived_at FROM rating_files
),
all_text AS (
  SELECT l.file_idx, l.line_no, l.line, f.kind, trim(l.line, (SELECT c FROM ws)) AS text
  FROM rating_lines l JOIN files f ON f.file_idx = l.file_idx
),
bulk_text AS (
  SELECT file_idx, line_no, line, text FROM all_text WHERE kind = 'bulk'
),
classified AS (
  SELECT file_idx, line_no, text,
         text LIKE '%:' AS is_header,
         CASE WHEN text LIKE '%:' THEN
           TRY_CAST(trim(left(text, length(text) - 1), (SELECT c FROM ws)) AS INTEGER) END AS header_id
  FROM bulk_text WHERE text <> ''
),
carried AS (
  SELECT *, last_value(CASE WHEN is_header THEN header_id END IGNORE NULLS)
              OVER (PARTITION BY file_idx ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS movie_id
  FROM classified
),
staging AS (
  SELECT row_number() OVER (ORDER BY file_idx, line_no) AS seq, movie_id,
         CAST(trim(string_split(text, ',')[1], (SELECT c FROM ws)) AS INTEGER) AS customer_id,
         CAST(trim(string_split(text, ',')[2], (SELECT c FROM ws)) AS INTEGER) AS rating,
         string_split(text, ',')[3] AS date
  FROM carried WHERE NOT is_header
),
staging_dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(date AS DATE) END AS full_date
  FROM staging
),
fact_extract AS (
  SELECT seq, customer_id, movie_id,
         CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
         rating AS rating_value
  FROM staging_dated WHERE movie_id IS NOT NULL AND full_date IS NOT NULL
),
fact_rating AS (
  SELECT customer_id, movie_id, date_key, CAST(rating_value AS TINYINT) AS rating_value
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, movie_id, date_key ORDER BY seq) AS rn
        FROM fact_extract WHERE rating_value BETWEEN 1 AND 5)
  WHERE rn = 1
),
dim_usuario AS (
  SELECT DISTINCT customer_id FROM staging
),
dim_fecha AS (
  SELECT DISTINCT
         CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
         full_date,
         CAST(year(full_date) AS SMALLINT) AS year,
         CAST(quarter(full_date) AS TINYINT) AS quarter,
         CAST(month(full_date) AS TINYINT) AS month,
         CAST(day(full_date) AS TINYINT) AS day,
         CAST(weekofyear(full_date) AS TINYINT) AS week_of_year
  FROM staging_dated WHERE full_date IS NOT NULL
),
title_decoded AS (
  SELECT line_no,
         array_to_string(list_transform(range(0, length(hex(raw)), 2),
             lambda i: chr(('0x' || substr(hex(raw), i + 1, 2))::INTEGER)), '') AS text
  FROM title_lines
),
title_text AS (
  SELECT line_no, trim(text, (SELECT c FROM ws)) AS text FROM title_decoded
),
movie_extract AS (
  SELECT line_no, movie_id, year_text, title,
         CAST(CASE WHEN regexp_full_match(year_text, '[0-9]+') THEN CAST(year_text AS INTEGER)
                   ELSE 1800 END AS SMALLINT) AS year_of_release
  FROM (SELECT line_no,
               TRY_CAST(trim(regexp_extract(text, '(?s)^([^,]*),([^,]*),(.*)$', 1), (SELECT c FROM ws)) AS INTEGER) AS movie_id,
               regexp_extract(text, '(?s)^([^,]*),([^,]*),(.*)$', 2) AS year_text,
               trim(regexp_extract(text, '(?s)^([^,]*),([^,]*),(.*)$', 3), (SELECT c FROM ws)) AS title
        FROM title_text WHERE regexp_matches(text, '(?s)^[^,]*,[^,]*,'))
),
dim_pelicula AS (
  SELECT movie_id, left(title, 255) AS title, year_of_release
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn
        FROM movie_extract WHERE movie_id IS NOT NULL)
  WHERE rn = 1
),
delta_lines AS (
  SELECT a.file_idx, a.line_no, a.text, f.arrived_at,
         last_value(CASE WHEN a.text LIKE '%:' THEN
                      TRY_CAST(trim(left(a.text, length(a.text) - 1), (SELECT c FROM ws)) AS INTEGER) END
                    IGNORE NULLS)
           OVER (PARTITION BY a.file_idx ORDER BY a.line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS movie_id
  FROM all_text a JOIN files f ON f.file_idx = a.file_idx
  WHERE a.kind = 'delta' AND a.text <> ''
),
delta_parsed AS (
  SELECT file_idx, line_no, arrived_at, movie_id,
         TRY_CAST(trim(p[1], (SELECT c FROM ws)) AS INTEGER) AS customer_id,
         TRY_CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) AS rating, p[3] AS date
  FROM (SELECT *, string_split(text, ',') AS p FROM delta_lines WHERE NOT text LIKE '%:')
  WHERE len(p) = 3
    AND regexp_full_match(trim(p[1], (SELECT c FROM ws)), '[+-]?[0-9]+')
    AND regexp_full_match(trim(p[2], (SELECT c FROM ws)), '[+-]?[0-9]+')
    AND TRY_CAST(trim(p[1], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL
    AND TRY_CAST(trim(p[2], (SELECT c FROM ws)) AS INTEGER) IS NOT NULL
),
delta_cand AS (
  SELECT file_idx, line_no, arrived_at, movie_id, customer_id, rating AS rating_value, full_date,
         CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key
  FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN TRY_CAST(date AS DATE) END AS full_date FROM delta_parsed)
  WHERE movie_id IS NOT NULL AND full_date IS NOT NULL AND rating BETWEEN 1 AND 5
),
merge_ranked AS (
  SELECT *, row_number() OVER w AS rn, first_value(rating_value) OVER w AS kept_rating
  FROM (SELECT customer_id, movie_id, date_key, CAST(rating_value AS INTEGER) AS rating_value, 0 AS src,
               CAST(NULL AS TIMESTAMP) AS arrived_at, CAST(NULL AS BIGINT) AS file_idx,
               CAST(NULL AS BIGINT) AS line_no
        FROM fact_rating
        UNION ALL
        SELECT customer_id, movie_id, date_key, rating_value, 1, CAST(arrived_at AS TIMESTAMP), file_idx, line_no
        FROM delta_cand)
  WINDOW w AS (PARTITION BY customer_id, movie_id, date_key ORDER BY src, arrived_at, file_idx, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
