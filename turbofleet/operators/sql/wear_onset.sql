-- The cycle at which each engine's channels shift most clearly.
WITH readings AS (
  UNPIVOT (SELECT engine_id, cycle, temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor FROM processed_readings
           WHERE engine_id IS NOT NULL AND cycle IS NOT NULL)
  ON temperature_sensor, pressure_sensor, rpm_sensor, fuel_flow_sensor INTO NAME channel VALUE x
), known AS (
  SELECT *, x - AVG(x) OVER (PARTITION BY engine_id, channel) AS off, AVG(x) OVER (PARTITION BY engine_id, channel) AS mean,
         COUNT(*) OVER (PARTITION BY engine_id, channel) AS n
  FROM readings WHERE isfinite(x)
), cycles AS (
  SELECT engine_id, channel, cycle, mean, n, COUNT(*) AS own, SUM(off) AS total, SUM(off * off) AS squares, MIN(x) AS low, MAX(x) AS high
  FROM known GROUP BY ALL
), splits AS (
  SELECT engine_id, channel, cycle, mean, n,
         SUM(own) OVER earlier AS k, SUM(total) OVER earlier AS shift, SUM(squares) OVER engine AS spread,
         MIN(low) OVER engine < MAX(high) OVER engine AS varies
  FROM cycles
  WINDOW engine AS (PARTITION BY engine_id, channel),
         earlier AS (PARTITION BY engine_id, channel ORDER BY cycle ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
  SELECT engine_id, channel, cycle AS onset_cycle, mean + shift / k AS mean_before, mean - shift / (n - k) AS mean_after,
         shift * shift * n / (k * (n - k)) / spread AS explained
  FROM splits WHERE k IS NOT NULL AND varies
), near AS (
  SELECT * FROM judged QUALIFY explained >= MAX(explained) OVER (PARTITION BY engine_id, channel) - 1e-9
)
SELECT * FROM near QUALIFY onset_cycle = MIN(onset_cycle) OVER (PARTITION BY engine_id, channel)
