-- The full load: parse, quarantine, guard, delay rule, latest per trip, replace-mode merge.
WITH lt AS (
  SELECT CASE WHEN max(processed_at) IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00'
              ELSE greatest(TIMESTAMPTZ '2025-01-01 00:00:00+00',
                            CAST(CAST(max(processed_at) AT TIME ZONE 'UTC' AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC') END AS t
  FROM silver_trips),
parsed AS (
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
usable AS (SELECT * FROM parsed WHERE NOT ((trip_id IS NULL OR length(regexp_replace(trip_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) OR (current_station_id IS NULL OR length(regexp_replace(current_station_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0) OR event_timestamp IS NULL)),
valid AS (SELECT * FROM usable WHERE NOT (coalesce(actual_arrival < actual_departure, false) OR coalesce(scheduled_arrival < scheduled_departure, false))),
d AS (SELECT *, coalesce(CAST(floor(epoch(actual_arrival)) AS BIGINT) - CAST(floor(epoch(scheduled_arrival)) AS BIGINT), CAST(floor(epoch(actual_departure)) AS BIGINT) - CAST(floor(epoch(scheduled_departure)) AS BIGINT)) AS s FROM valid),
m AS (SELECT *, sign(s) * ((10 * abs(s) + 3) // 6) / 100.0 AS delay_minutes FROM d),
rows AS (
SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id,
       current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival,
       event_timestamp, passengers_count, platform, delay_minutes,
       CASE WHEN delay_minutes IS NULL THEN NULL ELSE delay_minutes > 5 END AS is_delayed,
       CASE WHEN delay_minutes IS NULL THEN 'UNKNOWN' WHEN delay_minutes > 5 THEN 'DELAYED' ELSE 'ON_TIME' END AS delay_status,
       CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS trip_date,
       (SELECT t FROM lt) AS processed_at,
       event_id
FROM m
),
src AS (
  SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date, processed_at, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC NULLS LAST, trip_id ASC NULLS LAST, train_number ASC NULLS LAST, operator ASC NULLS LAST, origin_station_id ASC NULLS LAST, destination_station_id ASC NULLS LAST, current_station_id ASC NULLS LAST, current_station_name ASC NULLS LAST, scheduled_departure ASC NULLS LAST, actual_departure ASC NULLS LAST, scheduled_arrival ASC NULLS LAST, actual_arrival ASC NULLS LAST, passengers_count ASC NULLS LAST, platform ASC NULLS LAST, delay_minutes ASC NULLS LAST, is_delayed ASC NULLS LAST, delay_status ASC NULLS LAST, trip_date ASC NULLS LAST) AS rn
    FROM rows WHERE trip_id IS NOT NULL) WHERE rn = 1),
tk AS (SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date, processed_at, event_id FROM silver_trips WHERE trip_id IS NOT NULL),
merged AS (
  SELECT s.trip_id, s.train_number, s.operator, s.origin_station_id, s.destination_station_id, s.current_station_id, s.current_station_name, s.scheduled_departure, s.actual_departure, s.scheduled_arrival, s.actual_arrival, s.event_timestamp, s.passengers_count, s.platform, s.delay_minutes, s.is_delayed, s.delay_status, s.trip_date, s.processed_at, s.event_id FROM tk JOIN src s ON tk.trip_id = s.trip_id
  UNION ALL SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date, processed_at, event_id FROM tk WHERE trip_id NOT IN (SELECT trip_id FROM src)
  UNION ALL SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date, processed_at, event_id FROM src WHERE trip_id NOT IN (SELECT trip_id FROM tk)
  UNION ALL SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date, processed_at, event_id FROM silver_trips WHERE trip_id IS NULL)
SELECT trip_id, train_number, operator, origin_station_id, destination_station_id, current_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, event_timestamp, passengers_count, platform, delay_minutes, is_delayed, delay_status, trip_date, processed_at, event_id FROM merged
