"""Storage keys under which accepted events and rejected elements are filed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplake.functions.timeparse import utc_date


def storage_stamp(ts: Column) -> Column:
    """UTC yyyyMMddTHHmmss + six fraction digits + Z (session zone must be UTC)."""
    return F.date_format(ts, "yyyyMMdd'T'HHmmssSSSSSS'Z'")


def bronze_key(received_at: Column, trip_id: Column, event_id: Column) -> Column:
    """train_events/ingest_date=D/trip_id=T/<stamp>_<event id>.json.

    Every '/' in the trip id becomes '_'; a null or empty event id is 'noevt'.
    """
    evt = F.coalesce(F.nullif(event_id, F.lit("")), F.lit("noevt"))
    return F.concat(
        F.lit("train_events/ingest_date="),
        F.date_format(utc_date(received_at), "yyyy-MM-dd"),
        F.lit("/trip_id="),
        F.replace(trip_id, F.lit("/"), F.lit("_")),
        F.lit("/"),
        storage_stamp(received_at),
        F.lit("_"),
        evt,
        F.lit(".json"),
    )


def dlq_key(received_at: Column, reason_code: Column) -> Column:
    """schema_rejected/ingest_date=D/reason=R/<stamp>.json."""
    return F.concat(
        F.lit("schema_rejected/ingest_date="),
        F.date_format(utc_date(received_at), "yyyy-MM-dd"),
        F.lit("/reason="),
        reason_code,
        F.lit("/"),
        storage_stamp(received_at),
        F.lit(".json"),
    )


def unique_key(received_at: Column, name: Column, payload_id: Column, pos: Column, accepted: Column) -> Column:
    """A key that no other element has: its day, its trip or reason (``name``), its origin.

    The request's id and the place in it tell apart elements that came at one moment.
    """
    folder = F.when(accepted, "train_events").otherwise("schema_rejected")
    level = F.when(accepted, "trip_id=").otherwise("reason=")
    day = F.concat(F.lit("ingest_date="), F.date_format(utc_date(received_at), "yyyy-MM-dd"))
    value = F.concat(level, F.replace(name, F.lit("/"), F.lit("_")))
    file = F.concat(F.concat_ws("_", storage_stamp(received_at), payload_id, pos), F.lit(".json"))
    return F.concat_ws("/", folder, day, value, file)
