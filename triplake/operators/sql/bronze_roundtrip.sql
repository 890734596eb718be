-- A Bronze round trip returns exactly the rows written.
SELECT trip_id, current_station_id, event_timestamp, event_id, train_number, operator, origin_station_id,
       destination_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival,
       actual_arrival, passengers_count, platform, ingest_date
FROM bronze_events
