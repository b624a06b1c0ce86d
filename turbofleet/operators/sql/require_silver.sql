-- Every stored reading under the Silver schema.
SELECT engine_id, cycle, op_setting_1, op_setting_2, op_setting_3, temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor, anomaly_status, processed_at FROM processed_readings
