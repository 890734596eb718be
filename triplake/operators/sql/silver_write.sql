-- Writing Silver and reading it back returns exactly the input rows.
SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id,
       current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival,
       event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date,
       processed_at, event_id
FROM silver_trips
