-- Trips per delay band, closed on the right at 5, 15 and 30 minutes; unknown last.
WITH b AS (
  SELECT CASE WHEN delay_minutes IS NULL THEN 5 WHEN delay_minutes <= 5 THEN 1 WHEN delay_minutes <= 15 THEN 2
              WHEN delay_minutes <= 30 THEN 3 ELSE 4 END AS band
  FROM silver_trips)
SELECT CAST(band AS INTEGER) AS band,
       ['1) 0-5 min (on time)', '2) 5-15 min', '3) 15-30 min', '4) 30+ min', '5) unknown'][band] AS bucket,
       count(*) AS trips
FROM b GROUP BY band
