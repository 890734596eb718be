-- Stations whose id carries two or more distinct display names, raw and tidied.
WITH n AS (
  SELECT DISTINCT current_station_id, current_station_name AS name FROM bronze_events
  WHERE current_station_id IS NOT NULL AND current_station_name IS NOT NULL)
SELECT current_station_id, count(*) AS raw_names, count(DISTINCT replace(lower(regexp_replace(regexp_replace(name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g')), 'ß', 'ss')) AS tidy_names,
       list_sort(list(name)) AS names
FROM n GROUP BY current_station_id HAVING count(*) >= 2
