-- The ten largest known delays.
SELECT CAST(row_number() OVER (ORDER BY delay_minutes DESC, trip_id ASC NULLS LAST, event_timestamp DESC NULLS LAST) AS INTEGER) AS rank,
       trip_id, train_number, operator, current_station_name, delay_minutes, delay_status
FROM silver_trips WHERE delay_minutes IS NOT NULL
QUALIFY rank <= 10
