"""The Bronze-to-Silver load and the jobs built from it.

One load: parse Bronze times, set aside corrupt rows (written to the
quarantine), split the rest with the temporal guard (rejects written to the
temporal dead-letter store, replacing what an earlier run of the same load
wrote), apply the delay rule, keep the latest valid update per trip, merge it
into the current Silver version and commit the result as a new version.

Bronze is scanned once: the tagged frame (text row + parsed times +
quarantine reason + guard flag) is persisted; one aggregate over it gives the
audit counts and materialises it, and it then feeds the three outputs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.timeparse import parse_iso_instant
from triplake.operators import rules, state
from triplake.sources import storage

MODES = ("replace", "newest")
_TS = "_ts_"

AUDIT_COLUMNS = [
    "events_read",
    "quarantined",
    "temporal_rejected",
    "valid_events",
    "distinct_trips",
    "silver_rows",
    "silver_delayed",
]


@dataclass
class LoadResult:
    """What one load produced."""

    silver: DataFrame
    version: int | None
    audit: dict = field(default_factory=dict)


def tag_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows (text kept) plus parsed times, ``_quarantine`` and ``_inverted``."""
    parsed = bronze.withColumns({f"{_TS}{f}": parse_iso_instant(F.col(f)) for f in schema.TIME_FIELDS})
    reason = rules.quarantine_reason(
        F.col("trip_id"), F.col("current_station_id"), F.col(f"{_TS}event_timestamp")
    )
    return parsed.withColumn("_quarantine", reason).withColumn(
        "_inverted", F.col("_quarantine").isNull() & rules.temporal_violation(_TS)
    )


def _stored_tags(bronze: DataFrame) -> DataFrame:
    """Tagged Bronze, persisted; only quarantined rows still need their times as text."""
    text = {f: F.when(F.col("_quarantine").isNotNull(), F.col(f)) for f in schema.TIME_FIELDS}
    return tag_bronze(bronze).withColumns(text).persist(StorageLevel.MEMORY_AND_DISK)


def quarantined_rows(tagged: DataFrame) -> DataFrame:
    """Rows set aside, with the Bronze columns unchanged and the reason."""
    return tagged.filter(F.col("_quarantine").isNotNull()).select(
        *[F.col(c) for c in rules.PARSED_COLUMNS], F.col("_quarantine").alias("quarantine_reason")
    )


def parsed_usable(tagged: DataFrame) -> DataFrame:
    """Rows past the quarantine, times as instants (``_inverted`` kept)."""
    cols = [
        F.col(f"{_TS}{c}").alias(c) if c in schema.TIME_FIELDS else F.col(c)
        for c in rules.PARSED_COLUMNS
    ]
    return tagged.filter(F.col("_quarantine").isNull()).select(*cols, "_inverted")


def merge(target: DataFrame, source: DataFrame, mode: str) -> DataFrame:
    """Merge a one-row-per-trip source into a Silver target."""
    if mode == "replace":
        return state.upsert_replace(target, source)
    if mode == "newest":
        return state.upsert_newest(target, source)
    raise ValueError(f"mode must be one of {MODES}")


def load(
    spark: SparkSession,
    bronze: DataFrame,
    store: storage.SilverStore,
    paths: storage.LakePaths,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
    load_time: dt.datetime | None = None,
    mode: str = "replace",
    run_id: str = "full",
    initial: DataFrame | None = None,
    version: int | None = None,
) -> LoadResult:
    """Run one load of ``bronze`` into ``store`` and return the new Silver.

    ``initial`` is the starting Silver table for an empty store: it is
    merged from directly and the result becomes the store's first version.
    Temporal rejects go to ``<temporal_dlq>/load=<run_id>`` and quarantined
    rows to ``<quarantine>/load=<run_id>``; rerunning a ``run_id`` replaces
    them.  ``version`` pins the Silver version to write (a replayed
    micro-batch rewrites its own version); by default the next one.  Empty
    Bronze leaves Silver unchanged: no new version is written.
    """
    if load_time is None:
        load_time = dt.datetime.now(dt.timezone.utc)
    if not store.exists() and initial is None:
        store.create_if_missing()
    if store.exists():
        base_version = store.current_version() if version is None else _base_before(store, version)
        base = store.read(base_version, origin=True)
    else:
        base_version, base = -1, initial.select(*schema.SILVER_COLUMNS)

    tagged = _stored_tags(bronze)
    try:
        # One aggregate over the tagged rows: the audit counts, and the action
        # that materialises the persisted frame for the writes below.
        valid_flag = F.col("_quarantine").isNull() & ~F.col("_inverted")
        audit = tagged.agg(
            F.count(F.lit(1)).alias("events_read"),
            F.count(F.col("_quarantine")).alias("quarantined"),
            F.count(F.when(F.col("_inverted"), 1)).alias("temporal_rejected"),
            F.count(F.when(valid_flag, 1)).alias("valid_events"),
            F.countDistinct(F.when(valid_flag, F.col("trip_id"))).alias("distinct_trips"),
        ).first().asDict()
        storage.write_rows_json(quarantined_rows(tagged), f"{paths.quarantine}/load={run_id}")
        usable = parsed_usable(tagged)
        storage.write_rows_json(
            rules.temporal_rejects(usable.filter(F.col("_inverted")).drop("_inverted")),
            f"{paths.temporal_dlq}/load={run_id}",
        )
        if audit["events_read"] == 0:
            if base_version < 0:
                base_version = store.commit(base)
            silver = store.read(base_version)
            return LoadResult(silver, base_version, _finish_audit(audit, silver))

        valid = usable.filter(~F.col("_inverted")).drop("_inverted")
        rows = rules.delay_rule(valid, threshold, load_time)
        # In newest mode the merge's own per-trip window picks the latest
        # update (all rows share the load stamp), so one shuffle suffices.
        source = rows if mode == "newest" else state.latest_per_trip(rows)
        merged = merge(base, source, mode)
        new_version = base_version + 1 if version is None else version
        store.write_version(merged, new_version)
    finally:
        tagged.unpersist()
    silver = store.read(new_version)
    return LoadResult(silver, new_version, _finish_audit(audit, silver))


def _base_before(store: storage.SilverStore, version: int) -> int:
    older = [v for v in store.versions() if v < version]
    if not older:
        raise storage.SilverNotReady(f"no Silver version before {version}")
    return older[-1]


def _finish_audit(audit: dict, silver: DataFrame) -> dict:
    row = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(F.col("delay_status") == schema.DELAYED, 1)).alias("silver_delayed"),
    ).first()
    audit.update(silver_rows=row["silver_rows"], silver_delayed=row["silver_delayed"])
    return {k: int(audit[k]) for k in AUDIT_COLUMNS}


def audit_frame(spark: SparkSession, audit: dict) -> DataFrame:
    """The load audit as a one-row DataFrame."""
    fields = ", ".join(f"{c} bigint" for c in AUDIT_COLUMNS)
    return spark.createDataFrame([tuple(audit[c] for c in AUDIT_COLUMNS)], fields)


def silver_from_events(
    events: DataFrame,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Silver built into an empty table from events whose times are instants.

    Rows that cannot identify a trip update are dropped, the temporal guard
    removes inverted updates, and the latest valid update per trip is kept.
    """
    ok = rules.quarantine_reason(
        F.col("trip_id"), F.col("current_station_id"), F.col("event_timestamp")
    ).isNull()
    valid = rules.temporal_valid(events.filter(ok))
    return state.latest_per_trip(rules.delay_rule(valid, threshold, load_time))


# --------------------------------------------------------------------------
# Comparing Silver tables
# --------------------------------------------------------------------------

_COMPARED = [c for c in schema.SILVER_COLUMNS if c != "processed_at"]


def first_difference(a: str, b: str) -> Column:
    """Name of the first column (Silver order, processed_at skipped) that differs."""
    expr = None
    for c in _COMPARED:
        cond = ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr


def silver_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows that differ between two Silver tables, ignoring processed_at.

    Identical rows cancel as multisets first (``exceptAll`` both ways), so
    only changed rows reach the keyed comparison.
    """
    a = first.select(*_COMPARED)
    b = second.select(*_COMPARED)
    only_a = a.exceptAll(b).alias("a")
    only_b = b.exceptAll(a).alias("b")
    joined = only_a.join(only_b, F.col("a.trip_id") == F.col("b.trip_id"), "full_outer")
    return joined.select(
        F.coalesce(F.col("a.trip_id"), F.col("b.trip_id")).alias("trip_id"),
        first_difference("a", "b").alias("column_name"),
    )


def silver_change_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips a load inserted or updated, with their status before and after."""
    b = before.filter(F.col("trip_id").isNotNull())
    a = after.filter(F.col("trip_id").isNotNull())
    changed = (
        a.select(*_COMPARED)
        .exceptAll(b.select(*_COMPARED))
        .select("trip_id")
        .unionByName(b.select(*_COMPARED).exceptAll(a.select(*_COMPARED)).select("trip_id"))
        .distinct()
    )
    before_status = b.groupBy("trip_id").agg(
        F.min("delay_status").alias("status_before"), F.lit(True).alias("_was")
    )
    after_status = a.groupBy("trip_id").agg(F.min("delay_status").alias("status_after"))
    return (
        changed.join(after_status, "trip_id", "inner")
        .join(before_status, "trip_id", "left")
        .select(
            "trip_id",
            F.when(F.col("_was").isNull(), F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
            "status_before",
            "status_after",
        )
    )


# --------------------------------------------------------------------------
# Replays
# --------------------------------------------------------------------------


def midnight_after(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)


def replay_by_ingest_day(
    spark: SparkSession,
    bronze: DataFrame,
    initial: DataFrame,
    store: storage.SilverStore,
    paths: storage.LakePaths,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
) -> LoadResult:
    """Load Bronze one ingest day at a time in newest mode, as scheduled runs do.

    Each day's load uses load_time = midnight UTC after that day and commits
    its own Silver version on top of the previous day's.  A day's version holds the
    day's newest update of each trip; the table is written whole only when such updates
    outweigh it, and at the end, so a day's work follows its own size.  Bronze is parsed,
    quarantined and guarded once: quarantined rows and temporal rejects are
    written in one job each, partitioned by ingest day (each day's rejects
    written once), and the valid, delay-annotated rows are staged partitioned
    by ingest day, so each daily load reads only its own partition.  The driver loops over the list of days only.
    """
    staging = f"{paths.state}/replay_staging"
    tagged = _stored_tags(bronze)
    try:
        quarantined_rows(tagged).write.mode("overwrite").partitionBy("ingest_date").json(
            f"{paths.quarantine}/replay"
        )
        usable = parsed_usable(tagged)
        rejects = rules.temporal_rejects(usable.drop("_inverted"), keep=("ingest_date",))
        rejects.write.mode("overwrite").partitionBy("ingest_date").json(
            f"{paths.temporal_dlq}/replay"
        )
        valid = usable.filter(~F.col("_inverted")).drop("_inverted")
        stamped = rules.delay_rule(
            valid.withColumn("_ingest_date", F.col("ingest_date")),
            threshold,
            _midnight_after_col(F.col("ingest_date")),
            keep=("_ingest_date",),
        )
        stamped.write.mode("overwrite").partitionBy("_ingest_date").parquet(staging)
    finally:
        tagged.unpersist()
    days = [r[0] for r in bronze.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    version = first = store.commit(initial)
    staged = spark.read.parquet(staging)
    days = [day for day in days if day is not None]
    for version, day in enumerate(days, first + 1):
        source = staged.filter(F.col("_ingest_date") == F.lit(day)).drop("_ingest_date")
        store.write_updates(state.latest_per_trip(source), version)
        if day == days[-1] or store.merge_is_due(version):
            store.write_version(store.read(version, origin=True), version)
    return LoadResult(store.read(version), version, {})


def _midnight_after_col(day: Column) -> Column:
    return F.timestamp_seconds((F.unix_date(day) + F.lit(1)).cast("bigint") * F.lit(86400))


def fold_newest(
    initial: DataFrame,
    bronze: DataFrame,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
) -> DataFrame:
    """The result of a day-by-day newest-mode replay, computed in one pass.

    Every valid update competes once, stamped with the load time of its
    ingest day; a trip's winner is what the sequential replay converges to.
    """
    tagged = tag_bronze(bronze)
    valid = parsed_usable(tagged).filter(~F.col("_inverted")).drop("_inverted")
    stamp = F.timestamp_seconds(
        (F.unix_date(F.col("ingest_date")) + F.lit(1)).cast("bigint") * F.lit(86400)
    )
    rows = rules.delay_rule(valid, threshold, stamp)
    return state.upsert_newest(initial, rows)
