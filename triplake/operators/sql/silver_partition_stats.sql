-- Rows, distinct trips, misfiled rows and latest load per trip date.
SELECT trip_date, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE trip_date IS DISTINCT FROM
             CAST(to_timestamp(floor(epoch(event_timestamp) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)) AS misfiled,
       max(processed_at) AS last_processed
FROM silver_trips GROUP BY trip_date
