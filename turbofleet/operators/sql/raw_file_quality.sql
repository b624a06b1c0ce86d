-- Per raw cycle file: lines, blanks, accepted and rejected lines, engines, last cycle.
WITH tokens AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS f
  FROM cycle_text_lines
), checked AS (
  SELECT *, len(f) AS n,
         len(f) > 0 AND list_bool_and(list_transform(f[1:26], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric26,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[1] AS DOUBLE) END) AS INTEGER) AS engine_id,
         TRY_CAST(trunc(CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DOUBLE) END) AS INTEGER) AS cycle
  FROM tokens
)
SELECT file_name,
       CAST(regexp_extract(file_name, '^([0-9]{5})', 1) AS INTEGER) AS position,
       COUNT(*) AS lines,
       COUNT_IF(n = 0) AS blank_lines,
       COUNT_IF(n >= 26 AND numeric26) AS accepted_lines,
       COUNT_IF(n > 0 AND n < 26) AS short_lines,
       COUNT_IF(n >= 26 AND NOT numeric26) AS non_numeric_lines,
       COUNT(DISTINCT CASE WHEN n >= 26 AND numeric26 THEN engine_id END) AS engines,
       MAX(CASE WHEN n >= 26 AND numeric26 THEN cycle END) AS max_cycle
FROM checked GROUP BY file_name
