-- Each reading once: the row stored last, labelled with the current rule.
SELECT engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor,
       CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE' WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW' ELSE 'NORMAL' END AS anomaly_status,
       processed_at
FROM processed_readings
WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY engine_id, cycle ORDER BY processed_at DESC NULLS LAST, temperature_sensor DESC NULLS LAST,
  pressure_sensor DESC NULLS LAST, rpm_sensor DESC NULLS LAST, fuel_flow_sensor DESC NULLS LAST,
  op_setting_1 DESC NULLS LAST, op_setting_2 DESC NULLS LAST, op_setting_3 DESC NULLS LAST) = 1
