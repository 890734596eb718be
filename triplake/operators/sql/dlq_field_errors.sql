-- Field-level errors inside stored envelopes per (field, code).
WITH r AS (SELECT row_number() OVER () AS rid, ingest_date, errors FROM schema_rejects),
e AS (SELECT rid, ingest_date, unnest(errors) AS x FROM r WHERE errors IS NOT NULL)
SELECT x.field AS field, x.code AS code, count(*) AS errors, count(DISTINCT rid) AS envelopes,
       min(ingest_date) AS first_day, max(ingest_date) AS last_day
FROM e GROUP BY x.field, x.code
