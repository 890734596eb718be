"""Bronze-to-Silver rules: time parsing, quarantine, temporal guard, delay rule.

All are narrow (per-row) transformations: no shuffle, one codegen stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.numeric import delay_minutes_from_seconds
from triplake.functions.text import is_blank
from triplake.functions.timeparse import instant_to_text, parse_iso_instant, seconds_between, utc_date

PARSED_COLUMNS = schema.EVENT_FIELDS + ["ingest_date"]


def parse_timestamps(bronze: DataFrame) -> DataFrame:
    """The five ISO text times of every Bronze row as UTC instants."""
    return bronze.withColumns({f: parse_iso_instant(F.col(f)) for f in schema.TIME_FIELDS})


def quarantine_reason(trip_id: Column, station: Column, event_ts_parsed: Column) -> Column:
    """Why a Bronze row cannot identify a trip update, or null when it can."""
    return (
        F.when(trip_id.isNull() | is_blank(trip_id), F.lit("no_trip_id"))
        .when(station.isNull() | is_blank(station), F.lit("no_station"))
        .when(event_ts_parsed.isNull(), F.lit("bad_event_timestamp"))
    )


def tag_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows (text times) with a ``quarantine_reason`` column."""
    reason = quarantine_reason(
        F.col("trip_id"), F.col("current_station_id"), parse_iso_instant(F.col("event_timestamp"))
    )
    return bronze.withColumn("quarantine_reason", reason)


def corrupt_bronze_quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that cannot identify a trip update, with the first reason."""
    return tag_quarantine(bronze).filter(F.col("quarantine_reason").isNotNull())


def usable_parsed(
    bronze: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    """Parsed Bronze rows that pass the quarantine.

    Only those of the ingest days from ``first_day`` to ``last_day`` are read.
    A filter on the result can't do this: it doesn't reach the scan.
    """
    if first_day is not None:
        bronze = bronze.where(F.col("ingest_date") >= F.lit(first_day))
    if last_day is not None:
        bronze = bronze.where(F.col("ingest_date") <= F.lit(last_day))
    # The partition-id column makes the parsing projection a barrier for
    # predicate pushdown, so the quarantine and guard filters test the parsed
    # times instead of re-parsing the text inside the filter.
    parsed = parse_timestamps(bronze).withColumn("_parsed_in_partition", F.spark_partition_id())
    ok = quarantine_reason(
        F.col("trip_id"), F.col("current_station_id"), F.col("event_timestamp")
    ).isNull() & (F.col("_parsed_in_partition") >= 0)
    return parsed.filter(ok).drop("_parsed_in_partition")


def _actual_inverted(prefix: str = "") -> Column:
    arr, dep = F.col(f"{prefix}actual_arrival"), F.col(f"{prefix}actual_departure")
    return F.coalesce(arr < dep, F.lit(False))


def _scheduled_inverted(prefix: str = "") -> Column:
    arr, dep = F.col(f"{prefix}scheduled_arrival"), F.col(f"{prefix}scheduled_departure")
    return F.coalesce(arr < dep, F.lit(False))


def temporal_violation(prefix: str = "") -> Column:
    """Never-null flag: arrival before departure in the actual or scheduled pair.

    ``prefix`` selects parsed time columns stored under prefixed names.
    """
    return _actual_inverted(prefix) | _scheduled_inverted(prefix)


def temporal_reason() -> Column:
    """Reason text; the actual pair wins when both pairs are inverted."""
    return F.when(_actual_inverted(), F.lit(schema.TEMPORAL_ACTUAL_MESSAGE)).when(
        _scheduled_inverted(), F.lit(schema.TEMPORAL_SCHEDULED_MESSAGE)
    )


def temporal_valid(parsed: DataFrame) -> DataFrame:
    """Rows whose arrival is not before departure (null sides pass)."""
    return parsed.filter(~temporal_violation())


def temporal_rejects(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows failing the guard, in the temporal dead-letter format (UTC text times).

    ``keep`` names extra columns to carry along (e.g. ``ingest_date`` for a
    write partitioned by day).
    """
    bad = parsed.filter(temporal_violation())
    cols = [
        instant_to_text(F.col(f)).alias(f) if f in schema.TIME_FIELDS else F.col(f)
        for f in schema.EVENT_FIELDS
    ]
    return bad.select(
        *cols,
        F.lit(schema.TEMPORAL_REASON_CODE).alias("reason_code"),
        temporal_reason().alias("reason_human"),
        *keep,
    )


def delay_seconds() -> Column:
    """Arrival delay when both arrival times exist, else departure delay, else null."""
    arr = seconds_between(F.col("actual_arrival"), F.col("scheduled_arrival"))
    dep = seconds_between(F.col("actual_departure"), F.col("scheduled_departure"))
    return F.coalesce(arr, dep)


def delay_rule(
    valid: DataFrame,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
    load_time: dt.datetime | Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Delay minutes, delayed flag, status, trip date and load stamp; Silver order.

    ``load_time`` is a timezone-aware datetime, a Column, or None for the
    time of the query.  ``keep`` names extra input columns to carry along.
    """
    delay = delay_minutes_from_seconds(delay_seconds())
    is_delayed = F.when(delay.isNotNull(), delay > F.lit(int(threshold)))
    status = (
        F.when(delay.isNull(), F.lit(schema.UNKNOWN))
        .when(delay > F.lit(int(threshold)), F.lit(schema.DELAYED))
        .otherwise(F.lit(schema.ON_TIME))
    )
    if load_time is None:
        stamp = F.current_timestamp()
    elif isinstance(load_time, Column):
        stamp = load_time
    else:
        stamp = F.lit(load_time).cast("timestamp")
    out = valid.withColumns(
        {
            "delay_minutes": delay,
            "is_delayed": is_delayed,
            "delay_status": status,
            "trip_date": utc_date(F.col("event_timestamp")),
            "processed_at": stamp,
        }
    )
    return out.select(*schema.SILVER_COLUMNS, *keep)
