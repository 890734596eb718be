-- One row per distinct temporal reject with its number of copies.
SELECT trip_id, current_station_id, event_timestamp, event_id, train_number, operator, origin_station_id,
       destination_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival,
       actual_arrival, passengers_count, platform, reason_code, reason_human, count(*) AS copies
FROM temporal_rejects GROUP BY ALL
