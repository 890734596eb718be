-- Average departure delay (whole seconds, in minutes) by UTC hour of the scheduled departure.
WITH r AS (
  SELECT CAST(floor(epoch(scheduled_departure) / 3600) AS BIGINT) % 24 AS hour_utc,
         CAST(floor(epoch(actual_departure)) AS BIGINT) - CAST(floor(epoch(scheduled_departure)) AS BIGINT) AS s
  FROM silver_trips WHERE scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL)
SELECT CAST(hour_utc AS INTEGER) AS hour_utc, count(*) AS trips,
       sign(sum(s)) * ((2 * 100 * abs(sum(s)) + 60 * count(*)) // (2 * 60 * count(*))) / 100.0 AS avg_departure_delay,
       count(*) FILTER (WHERE s > 300) AS late_departures
FROM r GROUP BY hour_utc
