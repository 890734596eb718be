-- The smallest non-null trip id.
SELECT min(trip_id) AS trip_id FROM silver_trips HAVING min(trip_id) IS NOT NULL
