-- Each engine's most recent reading with its current label.
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY engine_id
           ORDER BY cycle DESC NULLS LAST, processed_at DESC,
                    temperature_sensor DESC NULLS LAST, pressure_sensor DESC NULLS LAST,
                    rpm_sensor DESC NULLS LAST, fuel_flow_sensor DESC NULLS LAST) AS rn
  FROM processed_readings WHERE engine_id IS NOT NULL
)
SELECT engine_id, cycle, temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor,
       CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END AS display_anomaly_status, processed_at
FROM ranked WHERE rn = 1 ORDER BY engine_id
