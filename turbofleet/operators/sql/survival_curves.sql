-- Kaplan-Meier estimate of the share of engines still running, per file group.
WITH tokens AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '[^ \t\r\n]+') AS f
  FROM cycle_text_lines
), checked AS (
  SELECT *, len(f) AS n,
         list_bool_and(list_transform(f[1:26], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS numeric26
  FROM tokens
  WHERE len(f) > 0
), engines AS (
  SELECT file_name, TRY_CAST(trunc(TRY_CAST(f[1] AS DOUBLE)) AS INTEGER) AS local_id, MAX(TRY_CAST(trunc(TRY_CAST(f[2] AS DOUBLE)) AS INTEGER)) AS cycle
  FROM checked WHERE n >= 26 AND numeric26 GROUP BY ALL
), ends AS (
  SELECT regexp_extract(file_name, '_([^_]*)\.txt$', 1) AS file_group, cycle, COUNT(*) AS ended, COUNT(*) FILTER (contains(file_name, '_train_')) AS failed
  FROM engines WHERE cycle IS NOT NULL GROUP BY ALL
), risks AS (
  SELECT *, CAST(SUM(ended) OVER (PARTITION BY file_group ORDER BY cycle DESC) AS BIGINT) AS at_risk FROM ends
), curves AS (
  SELECT file_group, cycle, at_risk, failed, PRODUCT(1 - failed / at_risk) OVER (PARTITION BY file_group ORDER BY cycle) AS survival FROM risks
)
SELECT * FROM curves WHERE failed > 0
