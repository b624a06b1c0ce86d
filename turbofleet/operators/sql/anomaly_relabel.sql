-- Every stored reading with its label under the current rule.
SELECT engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor, anomaly_status, processed_at,
       CASE WHEN temperature_sensor > 643.0 THEN 'HIGH_TEMPERATURE'
            WHEN pressure_sensor < 553.0 THEN 'LOW_PRESSURE'
            WHEN fuel_flow_sensor > 522.0 THEN 'HIGH_FUEL_FLOW'
            ELSE 'NORMAL' END AS computed_anomaly_status
FROM processed_readings
