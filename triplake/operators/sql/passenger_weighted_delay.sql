-- Passenger-weighted delay per operator, rounded half away from zero from the exact value.
WITH r AS (
  SELECT operator, passengers_count,
         CASE WHEN delay_minutes IS NOT NULL AND passengers_count > 0 THEN CAST(round(delay_minutes * 100) AS HUGEINT) * passengers_count END AS wh,
         CASE WHEN delay_minutes IS NOT NULL AND passengers_count > 0 THEN passengers_count END AS w
  FROM silver_trips)
SELECT operator, count(*) AS trips, sum(passengers_count) AS passengers,
       CASE WHEN sum(w) > 0 THEN sign(sum(wh)) * ((2 * abs(sum(wh)) + sum(w)) // (2 * sum(w))) / 100.0 END AS weighted_delay_minutes
FROM r GROUP BY operator
