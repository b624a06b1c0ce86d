-- Runs of cycles between 1 and an engine's greatest stored cycle that no reading has.
WITH stored AS (
  SELECT DISTINCT engine_id, cycle FROM processed_readings WHERE engine_id IS NOT NULL AND cycle >= 1
), pairs AS (
  SELECT engine_id, cycle, LAG(cycle, 1, 0) OVER (PARTITION BY engine_id ORDER BY cycle) AS before FROM stored
)
SELECT engine_id, before + 1 AS first_missing, cycle - 1 AS last_missing, cycle - before - 1 AS missing_count
FROM pairs WHERE cycle - before > 1
