-- Rows and trips by days between an event's UTC date and its ingest date.
WITH parsed AS (
  SELECT trip_id,
         current_station_id,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) END AS event_timestamp,
         event_id,
         train_number,
         operator,
         origin_station_id,
         destination_station_id,
         current_station_name,
         CASE WHEN regexp_full_match(scheduled_departure, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(scheduled_departure, '(Z|[+-]\d{2}:\d{2})$') THEN scheduled_departure ELSE scheduled_departure || 'Z' END AS TIMESTAMPTZ) END AS scheduled_departure,
         CASE WHEN regexp_full_match(actual_departure, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(actual_departure, '(Z|[+-]\d{2}:\d{2})$') THEN actual_departure ELSE actual_departure || 'Z' END AS TIMESTAMPTZ) END AS actual_departure,
         CASE WHEN regexp_full_match(scheduled_arrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(scheduled_arrival, '(Z|[+-]\d{2}:\d{2})$') THEN scheduled_arrival ELSE scheduled_arrival || 'Z' END AS TIMESTAMPTZ) END AS scheduled_arrival,
         CASE WHEN regexp_full_match(actual_arrival, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(actual_arrival, '(Z|[+-]\d{2}:\d{2})$') THEN actual_arrival ELSE actual_arrival || 'Z' END AS TIMESTAMPTZ) END AS actual_arrival,
         passengers_count,
         platform,
         ingest_date
  FROM bronze_events)
SELECT CAST(ingest_date - CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days,
       count(*) AS events, count(DISTINCT trip_id) AS trips
FROM parsed WHERE event_timestamp IS NOT NULL GROUP BY 1
