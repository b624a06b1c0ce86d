-- Per-engine label counts with anomaly total and grade.
WITH labelled AS (
  SELECT *, CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END AS lbl,
         CAST(TRY_CAST(CASE WHEN isfinite(temperature_sensor) THEN temperature_sensor END AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS t_u, CAST(TRY_CAST(CASE WHEN isfinite(pressure_sensor) THEN pressure_sensor END AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS p_u,
         CAST(TRY_CAST(CASE WHEN isfinite(rpm_sensor) THEN rpm_sensor END AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS r_u, CAST(TRY_CAST(CASE WHEN isfinite(fuel_flow_sensor) THEN fuel_flow_sensor END AS DECIMAL(28,10)) * 10000000000 AS HUGEINT) AS f_u
  FROM processed_readings
), grouped AS (
  SELECT engine_id, COUNT(*) AS total_records, MIN(cycle) AS first_cycle, MAX(cycle) AS latest_cycle,
         MAX(temperature_sensor) AS max_t,
         SUM(t_u) AS t_s, COUNT(t_u) AS t_c, COUNT_IF(isnan(temperature_sensor)) AS t_nan, COUNT_IF(temperature_sensor = 'inf'::DOUBLE) AS t_pinf, COUNT_IF(temperature_sensor = '-inf'::DOUBLE) AS t_ninf,
         SUM(p_u) AS p_s, COUNT(p_u) AS p_c, COUNT_IF(isnan(pressure_sensor)) AS p_nan, COUNT_IF(pressure_sensor = 'inf'::DOUBLE) AS p_pinf, COUNT_IF(pressure_sensor = '-inf'::DOUBLE) AS p_ninf,
         SUM(r_u) AS r_s, COUNT(r_u) AS r_c, COUNT_IF(isnan(rpm_sensor)) AS r_nan, COUNT_IF(rpm_sensor = 'inf'::DOUBLE) AS r_pinf, COUNT_IF(rpm_sensor = '-inf'::DOUBLE) AS r_ninf,
         SUM(f_u) AS f_s, COUNT(f_u) AS f_c, COUNT_IF(isnan(fuel_flow_sensor)) AS f_nan, COUNT_IF(fuel_flow_sensor = 'inf'::DOUBLE) AS f_pinf, COUNT_IF(fuel_flow_sensor = '-inf'::DOUBLE) AS f_ninf,
         COUNT_IF(lbl = 'NORMAL') AS normal_count,
         COUNT_IF(lbl = 'HIGH_TEMPERATURE') AS high_temperature_count,
         COUNT_IF(lbl = 'LOW_PRESSURE') AS low_pressure_count,
         COUNT_IF(lbl = 'HIGH_FUEL_FLOW') AS high_fuel_flow_count,
         MAX(processed_at) AS last_processed_at
  FROM labelled GROUP BY engine_id
), summary AS (
  SELECT engine_id, total_records, first_cycle, latest_cycle,
         CASE WHEN t_nan > 0 OR (t_pinf > 0 AND t_ninf > 0) THEN 'nan'::DOUBLE
            WHEN t_pinf > 0 THEN 'inf'::DOUBLE WHEN t_ninf > 0 THEN '-inf'::DOUBLE
            WHEN t_c = 0 THEN NULL
            WHEN t_s >= 0 THEN CAST((2 * t_s + t_c * 100000000) // (2 * t_c * 100000000) AS DOUBLE) / 100
            ELSE -CAST((-2 * t_s + t_c * 100000000) // (2 * t_c * 100000000) AS DOUBLE) / 100 END AS avg_temperature,
         CASE WHEN isfinite(max_t) THEN CAST(ROUND(CAST(max_t AS DECIMAL(28,10)), 2) AS DOUBLE) ELSE max_t END AS max_temperature,
         CASE WHEN p_nan > 0 OR (p_pinf > 0 AND p_ninf > 0) THEN 'nan'::DOUBLE
            WHEN p_pinf > 0 THEN 'inf'::DOUBLE WHEN p_ninf > 0 THEN '-inf'::DOUBLE
            WHEN p_c = 0 THEN NULL
            WHEN p_s >= 0 THEN CAST((2 * p_s + p_c * 100000000) // (2 * p_c * 100000000) AS DOUBLE) / 100
            ELSE -CAST((-2 * p_s + p_c * 100000000) // (2 * p_c * 100000000) AS DOUBLE) / 100 END AS avg_pressure,
         CASE WHEN r_nan > 0 OR (r_pinf > 0 AND r_ninf > 0) THEN 'nan'::DOUBLE
            WHEN r_pinf > 0 THEN 'inf'::DOUBLE WHEN r_ninf > 0 THEN '-inf'::DOUBLE
            WHEN r_c = 0 THEN NULL
            WHEN r_s >= 0 THEN CAST((2 * r_s + r_c * 100000000) // (2 * r_c * 100000000) AS DOUBLE) / 100
            ELSE -CAST((-2 * r_s + r_c * 100000000) // (2 * r_c * 100000000) AS DOUBLE) / 100 END AS avg_rpm,
         CASE WHEN f_nan > 0 OR (f_pinf > 0 AND f_ninf > 0) THEN 'nan'::DOUBLE
            WHEN f_pinf > 0 THEN 'inf'::DOUBLE WHEN f_ninf > 0 THEN '-inf'::DOUBLE
            WHEN f_c = 0 THEN NULL
            WHEN f_s >= 0 THEN CAST((2 * f_s + f_c * 100000000) // (2 * f_c * 100000000) AS DOUBLE) / 100
            ELSE -CAST((-2 * f_s + f_c * 100000000) // (2 * f_c * 100000000) AS DOUBLE) / 100 END AS avg_fuel_flow,
         normal_count, high_temperature_count, low_pressure_count, high_fuel_flow_count, last_processed_at
  FROM grouped
), gold AS (
  SELECT *, high_temperature_count + low_pressure_count + high_fuel_flow_count AS total_anomaly_count,
         CASE WHEN high_temperature_count + low_pressure_count + high_fuel_flow_count > 20 THEN 'CRITICAL'
              WHEN high_temperature_count + low_pressure_count + high_fuel_flow_count > 5 THEN 'WARNING'
              WHEN max_temperature > 643.5 THEN 'WARNING'
              ELSE 'HEALTHY' END AS health_status
  FROM summary
)
SELECT engine_id, normal_count, high_temperature_count, low_pressure_count, high_fuel_flow_count,
       total_anomaly_count, health_status
FROM gold ORDER BY engine_id NULLS LAST
