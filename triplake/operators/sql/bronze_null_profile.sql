-- Null count and share per Bronze column.
WITH c AS (
  SELECT count(*) AS n, count(*) - count(trip_id) AS trip_id, count(*) - count(current_station_id) AS current_station_id,
         count(*) - count(event_timestamp) AS event_timestamp, count(*) - count(event_id) AS event_id,
         count(*) - count(train_number) AS train_number, count(*) - count(operator) AS operator,
         count(*) - count(origin_station_id) AS origin_station_id, count(*) - count(destination_station_id) AS destination_station_id,
         count(*) - count(current_station_name) AS current_station_name, count(*) - count(scheduled_departure) AS scheduled_departure,
         count(*) - count(actual_departure) AS actual_departure, count(*) - count(scheduled_arrival) AS scheduled_arrival,
         count(*) - count(actual_arrival) AS actual_arrival, count(*) - count(passengers_count) AS passengers_count,
         count(*) - count(platform) AS platform, count(*) - count(ingest_date) AS ingest_date
  FROM bronze_events),
u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM c) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
SELECT column_name, (SELECT n FROM c) AS rows, nulls,
       CASE WHEN (SELECT n FROM c) > 0 THEN ((2 * 10000 * nulls + (SELECT n FROM c)) // (2 * (SELECT n FROM c))) / 100.0 END AS null_pct
FROM u
