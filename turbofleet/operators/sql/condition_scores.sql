-- Every reading's channels as standard deviations from the mean of its operating condition.
WITH known AS (
  SELECT *, isfinite(op_setting_1) AND isfinite(op_setting_2) AND isfinite(op_setting_3) AS has_condition FROM processed_readings
), readings AS (
  SELECT engine_id, cycle, processed_at,
         CASE WHEN has_condition THEN CAST(ROUND(TRY_CAST(op_setting_1 AS DECIMAL(28,10)), 0) AS DOUBLE) END AS condition_1,
         CASE WHEN has_condition THEN CAST(ROUND(TRY_CAST(op_setting_2 AS DECIMAL(28,10)), 2) AS DOUBLE) END AS condition_2,
         CASE WHEN has_condition THEN CAST(ROUND(TRY_CAST(op_setting_3 AS DECIMAL(28,10)), 0) AS DOUBLE) END AS condition_3,
         CASE WHEN isfinite(temperature_sensor) THEN temperature_sensor END AS t, CASE WHEN isfinite(pressure_sensor) THEN pressure_sensor END AS p,
         CASE WHEN isfinite(rpm_sensor) THEN rpm_sensor END AS r, CASE WHEN isfinite(fuel_flow_sensor) THEN fuel_flow_sensor END AS f
  FROM known
), spreads AS (
  SELECT condition_1, condition_2, condition_3,
         AVG(t) AS t_mean, CASE WHEN MIN(t) < MAX(t) THEN STDDEV_SAMP(t) END AS t_spread, AVG(p) AS p_mean, CASE WHEN MIN(p) < MAX(p) THEN STDDEV_SAMP(p) END AS p_spread,
         AVG(r) AS r_mean, CASE WHEN MIN(r) < MAX(r) THEN STDDEV_SAMP(r) END AS r_spread, AVG(f) AS f_mean, CASE WHEN MIN(f) < MAX(f) THEN STDDEV_SAMP(f) END AS f_spread
  FROM readings WHERE condition_1 IS NOT NULL GROUP BY ALL
)
SELECT engine_id, cycle, processed_at, condition_1, condition_2, condition_3, (t - t_mean) / t_spread AS temperature_score,
       (p - p_mean) / p_spread AS pressure_score, (r - r_mean) / r_spread AS rpm_score, (f - f_mean) / f_spread AS fuel_flow_score
FROM readings LEFT JOIN spreads USING (condition_1, condition_2, condition_3)
