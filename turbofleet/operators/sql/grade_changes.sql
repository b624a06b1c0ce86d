-- Each engine's grade after every batch, where it differs from the one before.
WITH batches AS (
  SELECT engine_id, processed_at,
         COUNT_IF(coalesce(temperature_sensor > 643.0, false) OR coalesce(pressure_sensor < 553.0, false) OR coalesce(fuel_flow_sensor > 522.0, false)) AS anomalies,
         MAX(temperature_sensor) AS hottest
  FROM processed_readings GROUP BY ALL
), totals AS (
  SELECT engine_id, processed_at, SUM(anomalies) OVER w AS anomalies, MAX(hottest) OVER w AS hottest
  FROM batches WINDOW w AS (PARTITION BY engine_id ORDER BY processed_at)
), grades AS (
  SELECT engine_id, processed_at AS changed_at,
         CASE WHEN anomalies > 20 THEN 'CRITICAL' WHEN anomalies > 5 THEN 'WARNING'
              WHEN CASE WHEN isfinite(hottest) THEN CAST(ROUND(CAST(hottest AS DECIMAL(28,10)), 2) AS DOUBLE) ELSE hottest END > 643.5 THEN 'WARNING'
              ELSE 'HEALTHY' END AS health_status
  FROM totals
), steps AS (
  SELECT *, LAG(health_status) OVER (PARTITION BY engine_id ORDER BY changed_at) AS previous_status FROM grades
)
SELECT engine_id, changed_at, previous_status, health_status FROM steps WHERE previous_status IS DISTINCT FROM health_status
