-- Stored readings per current label.
SELECT anomaly_status, COUNT(*) AS reading_count
FROM (SELECT CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END AS anomaly_status FROM processed_readings)
GROUP BY anomaly_status
