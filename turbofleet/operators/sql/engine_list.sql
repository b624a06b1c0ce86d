-- Distinct non-NULL engine ids with stored readings.
SELECT DISTINCT engine_id FROM processed_readings WHERE engine_id IS NOT NULL ORDER BY engine_id
