-- Trip ids (null included) held by more than one Silver row.
SELECT trip_id, count(*) AS rows FROM silver_trips GROUP BY trip_id HAVING count(*) > 1
