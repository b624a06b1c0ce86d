-- Readings stored after a higher cycle of the same engine was stored.
WITH r AS (
  SELECT DISTINCT engine_id, cycle, processed_at FROM processed_readings
  WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
), seen AS (
  SELECT a.engine_id, a.cycle, a.processed_at, MAX(b.cycle) AS later_cycle_seen
  FROM r a JOIN r b ON a.engine_id = b.engine_id AND b.processed_at < a.processed_at
  GROUP BY a.engine_id, a.cycle, a.processed_at
)
SELECT engine_id, cycle, processed_at, later_cycle_seen FROM seen WHERE later_cycle_seen > cycle
