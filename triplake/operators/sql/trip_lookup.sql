-- The Silver row of the smallest non-null trip id (one row).
SELECT * FROM silver_trips WHERE trip_id = (SELECT min(trip_id) FROM silver_trips) LIMIT 1
