-- Cycle lines that are not a 26-field numeric reading, with the reason.
WITH tokens AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS f
  FROM cycle_text_lines
), checked AS (
  SELECT *, len(f) AS n,
         list_bool_and(list_transform(f[1:26], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric26
  FROM tokens
  WHERE len(f) > 0
)
SELECT file_name, line_no, line,
       CASE WHEN n < 26 THEN 'SHORT' ELSE 'NON_NUMERIC' END AS reason,
       CAST(n AS INTEGER) AS field_count
FROM checked
WHERE n < 26 OR NOT numeric26
