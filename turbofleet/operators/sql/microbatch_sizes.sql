-- Rows, engines and current anomalies per stored micro-batch.
SELECT processed_at, COUNT(*) AS row_count, COUNT(DISTINCT engine_id) AS engine_count,
       COUNT_IF((CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END) <> 'NORMAL') AS anomaly_count
FROM processed_readings GROUP BY processed_at
