-- The 50 most delayed trips above 5 minutes, worst first, ties by trip id then newest event.
SELECT CAST(row_number() OVER (ORDER BY delay_minutes DESC, trip_id ASC NULLS LAST, event_timestamp DESC NULLS LAST) AS INTEGER) AS rank,
       trip_id, train_number, operator, current_station_name, delay_minutes, delay_status, scheduled_arrival, actual_arrival
FROM silver_trips WHERE delay_minutes > 5.0
QUALIFY rank <= 50
