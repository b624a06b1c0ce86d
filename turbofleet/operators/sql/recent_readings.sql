-- The newest 200 stored readings with their current labels.
SELECT engine_id, cycle, temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor,
       CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END AS display_anomaly_status, processed_at
FROM processed_readings
ORDER BY processed_at DESC, engine_id ASC NULLS LAST, cycle DESC NULLS LAST,
         temperature_sensor DESC NULLS LAST, pressure_sensor DESC NULLS LAST,
         rpm_sensor DESC NULLS LAST, fuel_flow_sensor DESC NULLS LAST
LIMIT 200
