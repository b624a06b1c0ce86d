-- Number of Gold rows: distinct engine ids, NULL counted once.
SELECT COUNT(*) AS gold_rows FROM (SELECT DISTINCT engine_id FROM processed_readings)
