-- Current grade versus the grade under a temperature limit of 642.9.
WITH g AS (
  SELECT engine_id,
         COUNT_IF((CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END) <> 'NORMAL') AS cur_n,
         COUNT_IF((CASE WHEN temperature_sensor > 642.9 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END) <> 'NORMAL') AS new_n,
         MAX(temperature_sensor) AS max_t
  FROM processed_readings GROUP BY engine_id
), r AS (
  SELECT engine_id, cur_n, new_n, CASE WHEN isfinite(max_t) THEN CAST(ROUND(CAST(max_t AS DECIMAL(28,10)), 2) AS DOUBLE) ELSE max_t END AS mx FROM g
), s AS (
  SELECT engine_id,
         CASE WHEN cur_n > 20 THEN 'CRITICAL' WHEN cur_n > 5 THEN 'WARNING' WHEN mx > 643.5 THEN 'WARNING' ELSE 'HEALTHY' END AS current_status,
         CASE WHEN new_n > 20 THEN 'CRITICAL' WHEN new_n > 5 THEN 'WARNING' WHEN mx > 643.5 THEN 'WARNING' ELSE 'HEALTHY' END AS proposed_status
  FROM r
)
SELECT engine_id, current_status, proposed_status, current_status <> proposed_status AS changed FROM s
