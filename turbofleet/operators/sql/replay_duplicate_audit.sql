-- (engine_id, cycle) pairs stored more than once.
SELECT engine_id, cycle, COUNT(*) AS copies, COUNT(DISTINCT processed_at) AS batches
FROM processed_readings
WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
GROUP BY engine_id, cycle
HAVING COUNT(*) >= 2
