-- Temperature over the cycles of engine 999.
SELECT cycle, temperature_sensor FROM processed_readings WHERE engine_id = 999 ORDER BY cycle NULLS LAST
