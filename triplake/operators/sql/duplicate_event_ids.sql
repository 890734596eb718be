-- Event ids used by Bronze rows with different content.
WITH v AS (
  SELECT event_id, trip_id, count(*) AS copies FROM bronze_events
  WHERE event_id IS NOT NULL AND event_id <> ''
  GROUP BY trip_id, current_station_id, event_timestamp, event_id, train_number, operator, origin_station_id,
           destination_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival,
           actual_arrival, passengers_count, platform)
SELECT event_id, sum(copies) AS rows, count(*) AS variants, count(DISTINCT trip_id) AS trips
FROM v GROUP BY event_id HAVING count(*) > 1
