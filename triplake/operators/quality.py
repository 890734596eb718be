"""Data-quality and operational analytics over Bronze and the dead-letter stores.

Group-bys are partial/final aggregations.  Counts of distinct rows are done
as two aggregation levels -- first on the full row (giving its copies), then
on the reporting key -- so the first exchange already collapses repeats and
no task holds a group's full value set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.numeric import pct_round2
from triplake.functions.text import tidy_name
from triplake.functions.timeparse import utc_date
from triplake.operators import rules
from triplake.operators.state import latest_per_trip


def _ones() -> Column:
    return F.count(F.lit(1))


# --------------------------------------------------------------------------
# Bronze
# --------------------------------------------------------------------------


def platform_usage(valid: DataFrame) -> DataFrame:
    """Updates, distinct trips and first/last sighting per (station, platform)."""
    return valid.groupBy("current_station_id", "platform").agg(
        _ones().alias("updates"),
        F.countDistinct("trip_id").alias("trips"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def trips_changing_date(valid: DataFrame) -> DataFrame:
    """Trips whose valid updates fall on two or more UTC dates."""
    per_day = valid.groupBy("trip_id", utc_date(F.col("event_timestamp")).alias("d")).agg(
        _ones().alias("n")
    )
    return (
        per_day.groupBy("trip_id")
        .agg(
            F.min("d").alias("first_date"),
            F.max("d").alias("last_date"),
            _ones().alias("dates"),
            F.sum("n").alias("updates"),
        )
        .filter(F.col("dates") > 1)
    )


def approx_station_trip_counts(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trips per station, exact update counts.

    The sketch is a fixed-size aggregation buffer, so a hub station costs no
    more memory than any other.
    """
    return (
        valid.filter(F.col("current_station_id").isNotNull())
        .groupBy("current_station_id")
        .agg(
            F.approx_count_distinct("trip_id", rsd).alias("trips_estimate"),
            _ones().alias("updates"),
        )
    )


def approx_distinct_trains(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct train numbers and trips per operator."""
    return valid.groupBy("operator").agg(
        F.approx_count_distinct("train_number", rsd).alias("trains_estimate"),
        F.approx_count_distinct("trip_id", rsd).alias("trips_estimate"),
    )


def heavy_hitter_stations(valid: DataFrame, share: float = 0.05) -> DataFrame:
    """Stations carrying at least ``share`` of all valid updates.

    The per-station count is map-side combined, so its exchange carries one
    row per station per task however hot a station is.  The grand total is
    a one-row aggregate joined back by broadcast (its size is exactly one
    row), so the station counts stay distributed.
    """
    counts = valid.groupBy("current_station_id").agg(_ones().alias("events_estimate"))
    total = counts.agg(F.sum("events_estimate").alias("_n")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .filter(F.col("current_station_id").isNotNull())
        .filter(F.col("events_estimate") >= F.lit(float(share)) * F.col("_n"))
        .select("current_station_id", "events_estimate")
    )


def trip_event_history(usable: DataFrame) -> DataFrame:
    """Per trip: updates, distinct updates, time span, stations, guard failures."""
    distinct_rows = usable.groupBy(*schema.EVENT_FIELDS).agg(
        _ones().alias("copies"),
        F.min("ingest_date").alias("min_ingest"),
        F.max("ingest_date").alias("max_ingest"),
    )
    return distinct_rows.groupBy("trip_id").agg(
        F.sum("copies").alias("updates"),
        _ones().alias("distinct_updates"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.countDistinct("current_station_id").alias("stations"),
        F.coalesce(F.sum(F.when(rules.temporal_violation(), F.col("copies"))), F.lit(0))
        .cast("bigint")
        .alias("invalid_updates"),
        F.min("min_ingest").alias("first_ingest"),
        F.max("max_ingest").alias("last_ingest"),
    )


def resent_events(bronze: DataFrame) -> DataFrame:
    """Events stored more than once (all 15 fields equal, ingest day ignored)."""
    return (
        bronze.filter(F.col("trip_id").isNotNull())
        .groupBy(*schema.EVENT_FIELDS)
        .agg(_ones().alias("copies"), F.countDistinct("ingest_date").alias("ingest_days"))
        .filter(F.col("copies") >= 2)
        .select("trip_id", "event_id", "event_timestamp", "copies", "ingest_days")
    )


def bronze_ingest_lag(parsed: DataFrame) -> DataFrame:
    """Rows and trips by days between an event and the day it was stored."""
    return (
        parsed.filter(F.col("event_timestamp").isNotNull())
        .withColumn(
            "lag_days",
            F.datediff(F.col("ingest_date"), utc_date(F.col("event_timestamp"))).cast("int"),
        )
        .groupBy("lag_days")
        .agg(_ones().alias("events"), F.countDistinct("trip_id").alias("trips"))
    )


def station_name_conflicts(bronze: DataFrame) -> DataFrame:
    """Stations whose id carries more than one display name."""
    names = (
        bronze.filter(F.col("current_station_id").isNotNull() & F.col("current_station_name").isNotNull())
        .select("current_station_id", F.col("current_station_name").alias("name"))
        .distinct()
    )
    return (
        names.groupBy("current_station_id")
        .agg(
            _ones().alias("raw_names"),
            F.countDistinct(tidy_name(F.col("name"))).alias("tidy_names"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
        .filter(F.col("raw_names") >= 2)
    )


def bronze_null_profile(bronze: DataFrame) -> DataFrame:
    """Null count and share per Bronze column, in one scan."""
    cols = bronze.columns
    counts = bronze.agg(
        _ones().alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("x"),
    )
    return stacked.select(
        F.col("x.column_name").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.col("x.nulls").alias("nulls"),
        pct_round2(F.col("x.nulls"), F.col("_rows")).alias("null_pct"),
    )


def duplicate_event_ids(bronze: DataFrame) -> DataFrame:
    """Event ids shared by Bronze rows with different content."""
    variants = (
        bronze.filter(F.col("event_id").isNotNull() & (F.col("event_id") != ""))
        .groupBy(*schema.EVENT_FIELDS)
        .agg(_ones().alias("copies"))
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("copies").alias("rows"),
            _ones().alias("variants"),
            F.countDistinct("trip_id").alias("trips"),
        )
        .filter(F.col("variants") > 1)
    )


def stale_updates(latest: DataFrame, silver: DataFrame) -> DataFrame:
    """Trips whose newest Bronze update is older than their Silver row."""
    # Silver side: per trip, the newest event time and the (smallest) status
    # among the rows at that time -- one window, then a small aggregation.
    newest = F.max("event_timestamp").over(Window.partitionBy("trip_id"))
    s = (
        silver.filter(F.col("trip_id").isNotNull())
        .withColumn("_newest", newest)
        .filter(F.col("event_timestamp").eqNullSafe(F.col("_newest")))
        .groupBy("trip_id")
        .agg(
            F.max("_newest").alias("silver_event_timestamp"),
            F.min("delay_status").alias("silver_status"),
        )
    )
    b = latest.select(
        "trip_id",
        F.col("event_timestamp").alias("bronze_event_timestamp"),
        F.col("delay_status").alias("bronze_status"),
    )
    stale = F.col("bronze_event_timestamp").isNull() & F.col("silver_event_timestamp").isNotNull()
    stale = stale | (F.col("bronze_event_timestamp") < F.col("silver_event_timestamp"))
    return b.join(s, "trip_id", "inner").filter(stale).select(
        "trip_id", "bronze_event_timestamp", "silver_event_timestamp", "bronze_status", "silver_status"
    )


def latest_from_bronze(bronze: DataFrame, threshold: int, load_time) -> DataFrame:
    """latest_per_trip over the valid, delay-annotated Bronze rows."""
    valid = rules.temporal_valid(rules.usable_parsed(bronze))
    return latest_per_trip(rules.delay_rule(valid, threshold, load_time))


# --------------------------------------------------------------------------
# Dead-letter stores
# --------------------------------------------------------------------------


def dlq_reason_summary(dlq: DataFrame) -> DataFrame:
    """Envelopes, distinct keys, multi-error and mislabelled rows per day and reason."""
    return dlq.groupBy("ingest_date", "reason_code").agg(
        _ones().alias("envelopes"),
        F.countDistinct("dlq_key").alias("distinct_keys"),
        F.count(F.when(F.coalesce(F.size("errors"), F.lit(0)) >= 2, 1)).alias("multi_error"),
        F.count(F.when(~F.col("reason").eqNullSafe(F.col("reason_code")), 1)).alias("reason_mismatch"),
    )


def dlq_field_errors(dlq: DataFrame) -> DataFrame:
    """Stored field errors per (field, code): entries, envelopes, first/last day."""
    pairs = F.transform(
        F.coalesce(F.col("errors"), F.array().cast("array<struct<field:string,code:string,message:string>>")),
        lambda e: F.struct(e["field"].alias("field"), e["code"].alias("code")),
    )
    per_row = dlq.select(
        "ingest_date",
        F.explode(
            F.transform(
                F.array_distinct(pairs),
                lambda p: F.struct(p.alias("p"), F.size(F.filter(pairs, lambda x: x == p)).alias("n")),
            )
        ).alias("x"),
    )
    return per_row.groupBy(F.col("x.p.field").alias("field"), F.col("x.p.code").alias("code")).agg(
        F.sum("x.n").cast("bigint").alias("errors"),
        _ones().alias("envelopes"),
        F.min("ingest_date").alias("first_day"),
        F.max("ingest_date").alias("last_day"),
    )


def _event_day(text: Column) -> Column:
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def temporal_reject_summary(rejects: DataFrame) -> DataFrame:
    """Temporal dead-letter rows, distinct rejects and trips per reason and day."""
    distinct_rows = rejects.groupBy(*rejects.columns).agg(_ones().alias("copies"))
    return (
        distinct_rows.withColumn("event_day", _event_day(F.col("event_timestamp")))
        .groupBy("reason_human", "event_day")
        .agg(
            F.sum("copies").alias("rows"),
            _ones().alias("distinct_rejects"),
            F.countDistinct("trip_id").alias("trips"),
        )
    )


def temporal_reject_dedup(rejects: DataFrame) -> DataFrame:
    """One row per distinct temporal reject with its number of copies."""
    cols = [f.name for f in schema.TEMPORAL_REJECT_SCHEMA]
    return rejects.groupBy(*cols).agg(_ones().alias("copies"))
