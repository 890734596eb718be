-- Bronze rows that cannot identify a trip update, with the first reason.
WITH r AS (SELECT *, CASE WHEN trip_id IS NULL OR length(regexp_replace(trip_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 THEN 'no_trip_id'
            WHEN current_station_id IS NULL OR length(regexp_replace(current_station_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 THEN 'no_station'
            WHEN (CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?') THEN TRY_CAST(CASE WHEN regexp_matches(event_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN event_timestamp ELSE event_timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NULL THEN 'bad_event_timestamp' END AS quarantine_reason FROM bronze_events)
SELECT trip_id, current_station_id, event_timestamp, event_id, train_number, operator, origin_station_id, destination_station_id, current_station_name, scheduled_departure, actual_departure, scheduled_arrival, actual_arrival, passengers_count, platform, ingest_date, quarantine_reason FROM r WHERE quarantine_reason IS NOT NULL
