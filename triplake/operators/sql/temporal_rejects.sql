-- Guard failures in the temporal dead-letter format (UTC text times).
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
  FROM bronze_events),
usable AS (SELECT * FROM parsed WHERE NOT ((trip_id IS NULL OR length(regexp_replace(trip_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) OR (current_station_id IS NULL OR length(regexp_replace(current_station_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) OR event_timestamp IS NULL))
SELECT trip_id,
       current_station_id,
       CASE WHEN event_timestamp IS NOT NULL THEN strftime(event_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(event_timestamp) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(event_timestamp) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS event_timestamp,
       event_id,
       train_number,
       operator,
       origin_station_id,
       destination_station_id,
       current_station_name,
       CASE WHEN scheduled_departure IS NOT NULL THEN strftime(scheduled_departure AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(scheduled_departure) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(scheduled_departure) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS scheduled_departure,
       CASE WHEN actual_departure IS NOT NULL THEN strftime(actual_departure AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(actual_departure) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(actual_departure) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS actual_departure,
       CASE WHEN scheduled_arrival IS NOT NULL THEN strftime(scheduled_arrival AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(scheduled_arrival) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(scheduled_arrival) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS scheduled_arrival,
       CASE WHEN actual_arrival IS NOT NULL THEN strftime(actual_arrival AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(actual_arrival) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(actual_arrival) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END END AS actual_arrival,
       passengers_count,
       platform,
       'TEMPORAL_LOGIC_VIOLATION' AS reason_code,
       CASE WHEN coalesce(actual_arrival < actual_departure, false) THEN 'actual_arrival earlier than actual_departure'
            ELSE 'scheduled_arrival earlier than scheduled_departure' END AS reason_human
FROM usable WHERE (coalesce(actual_arrival < actual_departure, false) OR coalesce(scheduled_arrival < scheduled_departure, false))
