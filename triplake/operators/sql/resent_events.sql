-- Events stored more than once (all 15 fields equal, nulls equal).
SELECT trip_id, event_id, event_timestamp, count(*) AS copies, count(DISTINCT ingest_date) AS ingest_days
FROM bronze_events WHERE trip_id IS NOT NULL
GROUP BY trip_id, current_station_id, event_timestamp, event_id, train_number, operator, origin_station_id,
         destination_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival,
         actual_arrival, passengers_count, platform
HAVING count(*) >= 2
