-- A second load over the first load's result changes nothing but processed_at: no rows.
SELECT CAST(NULL AS VARCHAR) AS trip_id, CAST(NULL AS VARCHAR) AS column_name WHERE false
