-- For every operating condition and sensor, the limit that best tells readings near failure from others.
WITH tokens AS (
  SELECT file_name, regexp_extract_all(line, '[^ \t\r\n]+') AS f FROM cycle_text_lines WHERE contains(file_name, '_train_')
), checked AS (
  SELECT file_name, list_transform(f[1:26], lambda x: TRY_CAST(x AS DOUBLE)) AS v
  FROM tokens
  WHERE len(f) >= 26 AND list_bool_and(list_transform(f[1:26], lambda x: regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
), readings AS (
  SELECT file_name, v, TRY_CAST(trunc(v[1]) AS INTEGER) AS local_id, TRY_CAST(trunc(v[2]) AS INTEGER) AS cycle,
         CAST(ROUND(TRY_CAST(v[3] AS DECIMAL(28,10)), 0) AS DOUBLE) AS condition_1,
         CAST(ROUND(TRY_CAST(v[4] AS DECIMAL(28,10)), 2) AS DOUBLE) AS condition_2,
         CAST(ROUND(TRY_CAST(v[5] AS DECIMAL(28,10)), 0) AS DOUBLE) AS condition_3
  FROM checked
), marked AS (
  SELECT *, COALESCE(MAX(cycle) OVER (PARTITION BY file_name, local_id) - cycle < 30, FALSE) AS is_near FROM readings
), counts AS (
  SELECT condition_1, condition_2, condition_3, CAST(s.sensor AS INTEGER) AS sensor, v[5 + s.sensor] AS value,
         COUNT(*) FILTER (is_near) AS near, COUNT(*) FILTER (NOT is_near) AS other
  FROM marked, range(1, 22) AS s(sensor) GROUP BY ALL
), sums AS (
  SELECT *, SUM(near) OVER whole AS all_near, SUM(other) OVER whole AS all_other, SUM(near) OVER so_far AS near_up_to, SUM(other) OVER so_far AS other_up_to
  FROM counts
  WINDOW whole AS (PARTITION BY condition_1, condition_2, condition_3, sensor), so_far AS (PARTITION BY condition_1, condition_2, condition_3, sensor ORDER BY value)
), limits AS (
  SELECT *, 'ABOVE' AS direction, all_near - near_up_to AS hits, all_other - other_up_to AS alarms FROM sums
  UNION ALL
  SELECT *, 'BELOW' AS direction, near_up_to - near AS hits, other_up_to - other AS alarms FROM sums
)
SELECT condition_1, condition_2, condition_3, sensor, direction, value AS warning_limit, hits / all_near AS hit_rate, alarms / all_other AS false_alarm_rate
FROM limits
WHERE all_near > 0 AND all_other > 0
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY condition_1, condition_2, condition_3, sensor ORDER BY hits * all_other - alarms * all_near DESC, hits + alarms, direction
) = 1
