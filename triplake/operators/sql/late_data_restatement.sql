-- Each day's punctuality from the updates stored up to some days later.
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
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS processed_at,
       event_id, ingest_date
FROM m
),
days AS (SELECT DISTINCT trip_date AS day, horizon_days FROM rows, (SELECT unnest([0, 1, 7, 30]) AS horizon_days)),
known AS (
  SELECT day, horizon_days, r.*, row_number() OVER (PARTITION BY day, horizon_days, trip_id
         ORDER BY event_timestamp DESC, event_id DESC NULLS LAST, delay_minutes DESC NULLS LAST) AS rn
  FROM days JOIN rows r ON r.ingest_date <= day + CAST(horizon_days AS INTEGER)),
k AS (SELECT day, horizon_days, delay_status, CAST(round(delay_minutes * 100) AS BIGINT) AS cents FROM known WHERE rn = 1 AND trip_date = day)
SELECT d.day AS trip_date, d.horizon_days, count(k.day) AS trips,
       count(*) FILTER (WHERE delay_status = 'DELAYED') AS delayed,
       CASE WHEN count(cents) > 0 THEN sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents))) / 100.0 END AS avg_delay_minutes,
       CASE WHEN count(k.day) > 0 THEN ((20000 * count(*) FILTER (WHERE delay_status = 'ON_TIME') + count(k.day)) // (2 * count(k.day))) / 100.0 END AS on_time_pct
FROM days d LEFT JOIN k ON k.day = d.day AND k.horizon_days = d.horizon_days
GROUP BY d.day, d.horizon_days
