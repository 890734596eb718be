"""Small input tables built by the tests from invented values."""

from __future__ import annotations

import datetime as dt
import json

from triplake import schema

RECEIVED = dt.datetime(2024, 9, 21, 9, 0, 0, 123456, tzinfo=dt.timezone.utc)


def event(**fields) -> dict:
    """The fields that every update needs, with ``fields`` in place or in addition (...: absent)."""
    required = {"trip_id": "T1", "current_station_id": "S1", "event_timestamp": "2024-10-03T06:00:00Z"}
    return {name: value for name, value in (required | fields).items() if value is not ...}


def requests(spark, bodies, source="gw-test"):
    """ingest_requests rows from bodies (str kept as is, other values JSON-encoded)."""
    rows = []
    for i, b in enumerate(bodies):
        text = b if isinstance(b, str) else json.dumps(b, ensure_ascii=False)
        rows.append((1000 + i, RECEIVED, source, "application/json", text))
    return spark.createDataFrame(
        rows, "payload_id bigint, received_at timestamp, source string, content_type string, body string"
    )


def bronze_rows(spark, rows: list[dict], ingest_date=dt.date(2024, 9, 21)):
    """bronze_events rows (text times) from dicts; missing keys are null."""
    data = [tuple(r.get(f) for f in schema.EVENT_FIELDS) + (r.get("ingest_date", ingest_date),) for r in rows]
    return spark.createDataFrame(data, schema.BRONZE_SCHEMA)


def silver_rows(spark, rows: list[dict]):
    data = [tuple(r.get(c) for c in schema.SILVER_COLUMNS) for r in rows]
    return spark.createDataFrame(data, schema.SILVER_SCHEMA)
