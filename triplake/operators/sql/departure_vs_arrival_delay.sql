-- Per complete trip row: departure and arrival delay and minutes recovered, whole seconds first.
WITH r AS (
  SELECT trip_id, operator,
         CAST(floor(epoch(actual_departure)) AS BIGINT) - CAST(floor(epoch(scheduled_departure)) AS BIGINT) AS dep,
         CAST(floor(epoch(actual_arrival)) AS BIGINT) - CAST(floor(epoch(scheduled_arrival)) AS BIGINT) AS arr
  FROM silver_trips
  WHERE trip_id IS NOT NULL AND scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL
    AND scheduled_arrival IS NOT NULL AND actual_arrival IS NOT NULL)
SELECT trip_id, operator,
       sign(dep) * ((200 * abs(dep) + 60) // 120) / 100.0 AS departure_delay,
       sign(arr) * ((200 * abs(arr) + 60) // 120) / 100.0 AS arrival_delay,
       sign(dep - arr) * ((200 * abs(dep - arr) + 60) // 120) / 100.0 AS recovered_minutes
FROM r
