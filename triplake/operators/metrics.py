"""Punctuality metrics and serving queries over the Silver table.

Every function takes the Silver DataFrame and returns a lazy DataFrame.  They
are single-pass partial/final aggregations (map-side combine, one exchange on
the grouping key) or bounded top-k selections (``TakeOrderedAndProject``);
none collects rows to the driver.  Sort orders always end on a unique key so
results are deterministic.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.numeric import avg_round2, exact_sum, pct_round2, round_ratio2
from triplake.functions.timeparse import seconds_between, utc_date, utc_hour

log = logging.getLogger(__name__)


def _count_status(status: str) -> Column:
    return F.count(F.when(F.col("delay_status") == status, 1))


def _ranked(df: DataFrame, order: list[Column], limit: int | None) -> DataFrame:
    """Order, keep the first ``limit`` rows and number them from 1.

    With a limit the top-k runs as TakeOrderedAndProject and only the kept
    rows meet in the numbering window; the grouped inputs here are small
    (one row per station or operator), so the unlimited case is bounded too.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(int(limit))
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w))


def punctuality(silver: DataFrame) -> DataFrame:
    """One row: trips by status, average and maximum delay, on-time share."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_trips"),
        _count_status(schema.DELAYED).alias("delayed_trips"),
        _count_status(schema.ON_TIME).alias("on_time_trips"),
        _count_status(schema.UNKNOWN).alias("unknown_trips"),
        avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
        F.max("delay_minutes").alias("max_delay_minutes"),
        pct_round2(_count_status(schema.ON_TIME), F.count(F.lit(1))).alias("on_time_pct"),
    )


def by_station(silver: DataFrame, limit: int = 20) -> DataFrame:
    """Stations ranked by the average delay of trips whose latest update was there."""
    if not 1 <= int(limit) <= 200:
        raise ValueError("limit must be between 1 and 200")
    # Two levels: per (station, name) the numeric partials run in a hash
    # aggregation over all rows; the roll-up to station, where the name
    # minimum needs a sort-based aggregation, then sees one row per pair.
    pairs = silver.groupBy("current_station_id", "current_station_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("delay_minutes").alias("_n"),
        exact_sum(F.col("delay_minutes")).alias("_sum"),
        _count_status(schema.DELAYED).alias("_delayed"),
    )
    grouped = pairs.groupBy("current_station_id").agg(
        F.min("current_station_name").alias("station_name"),
        F.sum("_rows").alias("trips"),
        round_ratio2(F.sum("_sum"), F.sum("_n")).alias("avg_delay_minutes"),
        F.sum("_delayed").alias("delayed"),
    )
    order = [F.col("avg_delay_minutes").desc_nulls_last(), F.col("current_station_id").asc_nulls_last()]
    return _ranked(grouped, order, limit).select(
        F.col("rank").cast("int"),
        "current_station_id",
        "station_name",
        "trips",
        "avg_delay_minutes",
        "delayed",
    )


def station_labels(silver: DataFrame, limit: int = 12) -> DataFrame:
    """Chart labels for the worst stations: name, else id; a null average is 0."""
    return by_station(silver, limit).select(
        "rank",
        F.coalesce("station_name", "current_station_id").alias("label"),
        F.coalesce("avg_delay_minutes", F.lit(0.0)).alias("avg_delay_minutes"),
        "trips",
    )


def by_operator(silver: DataFrame) -> DataFrame:
    """Trips, average delay and on-time share per operator (null and '' included)."""
    return (
        silver.groupBy("operator")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
            pct_round2(_count_status(schema.ON_TIME), F.count(F.lit(1))).alias("on_time_pct"),
        )
        .orderBy(F.col("trips").desc(), F.col("operator").asc_nulls_last())
    )


def operator_ranking(silver: DataFrame) -> DataFrame:
    """Named operators ranked by average delay, worst first."""
    grouped = (
        silver.filter(F.col("operator").isNotNull())
        .groupBy("operator")
        .agg(
            avg_round2(F.col("delay_minutes")).alias("avg_delay"),
            F.count(F.lit(1)).alias("trips"),
        )
    )
    order = [F.col("avg_delay").desc_nulls_last(), F.col("operator").asc()]
    return _ranked(grouped, order, None).select(
        F.col("rank").cast("int"), "operator", "avg_delay", "trips"
    )


def delay_band(delay: Column, edges=schema.DEFAULT_BAND_EDGES) -> Column:
    """Band number 1..5: closed on the right at each edge, 5 for unknown."""
    e1, e2, e3 = edges
    return (
        F.when(delay.isNull(), 5)
        .when(delay <= e1, 1)
        .when(delay <= e2, 2)
        .when(delay <= e3, 3)
        .otherwise(4)
    )


def delay_histogram(silver: DataFrame, edges=schema.DEFAULT_BAND_EDGES) -> DataFrame:
    """Trips per delay band; empty bands are omitted."""
    labels = F.array(*[F.lit(x) for x in schema.BAND_LABELS])
    return (
        silver.select(delay_band(F.col("delay_minutes"), edges).alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col("band").cast("int"),
            F.element_at(labels, F.col("band")).alias("bucket"),
            "trips",
        )
        .orderBy("band")
    )


def _delay_order() -> list[Column]:
    return [
        F.col("delay_minutes").desc(),
        F.col("trip_id").asc_nulls_last(),
        F.col("event_timestamp").desc_nulls_last(),
    ]


_LIST_COLUMNS = [
    "trip_id",
    "train_number",
    "operator",
    "current_station_name",
    "delay_minutes",
    "delay_status",
]


def delayed_trips(silver: DataFrame, min_delay: float = 5.0, limit: int = 50) -> DataFrame:
    """The most delayed trips strictly above ``min_delay``, worst first."""
    if not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    rows = silver.filter(F.col("delay_minutes") > F.lit(float(min_delay)))
    cols = _LIST_COLUMNS + ["scheduled_arrival", "actual_arrival"]
    ranked = _ranked(rows.select(*cols, "event_timestamp"), _delay_order(), limit)
    return ranked.select(F.col("rank").cast("int"), *cols)


def worst_delays(silver: DataFrame, limit: int = 10) -> DataFrame:
    """The largest known delays, with no threshold."""
    rows = silver.filter(F.col("delay_minutes").isNotNull())
    ranked = _ranked(rows.select(*_LIST_COLUMNS, "event_timestamp"), _delay_order(), limit)
    return ranked.select(F.col("rank").cast("int"), *_LIST_COLUMNS)


class TripIntegrityError(RuntimeError):
    """Several Silver rows hold one trip id."""


def trip_lookup(silver: DataFrame, trip_id: str | None, strict: bool = False) -> DataFrame:
    """The Silver row of one trip by exact id (no trimming, case-sensitive).

    The matches are counted first (a pushed-down, pruned scan; Silver files
    are sorted by trip_id so row groups are skipped).  Several matches are an
    integrity error: it is logged and one row is returned, or with ``strict``
    :class:`TripIntegrityError` is raised.
    """
    if trip_id is None:
        return silver.limit(0)
    matches = silver.filter(F.col("trip_id") == F.lit(trip_id))
    n = matches.select("trip_id").limit(2).count()
    if n > 1:
        log.error("integrity error: several Silver rows for trip_id %r", trip_id)
        if strict:
            raise TripIntegrityError(f"several Silver rows for trip_id {trip_id!r}")
    return matches.limit(1)


def any_trip(silver: DataFrame) -> DataFrame:
    """One non-null trip id from Silver (the smallest, for repeatability)."""
    return silver.select("trip_id").filter(F.col("trip_id").isNotNull()).orderBy("trip_id").limit(1)


def key_uniqueness(silver: DataFrame) -> DataFrame:
    """Trip ids (null included) held by more than one Silver row."""
    return (
        silver.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def daily_punctuality(silver: DataFrame) -> DataFrame:
    """Status counts, average delay and on-time share per trip date."""
    return silver.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_status(schema.DELAYED).alias("delayed"),
        _count_status(schema.ON_TIME).alias("on_time"),
        _count_status(schema.UNKNOWN).alias("unknown"),
        avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
        pct_round2(_count_status(schema.ON_TIME), F.count(F.lit(1))).alias("on_time_pct"),
    )


def operator_daily_punctuality(silver: DataFrame) -> DataFrame:
    """Trips, delayed trips, average delay and on-time share per (trip date, operator).

    The day-by-day trend of each operator's punctuality; null dates and
    operators are their own groups.
    """
    return silver.groupBy("trip_date", "operator").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_status(schema.DELAYED).alias("delayed"),
        avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
        pct_round2(_count_status(schema.ON_TIME), F.count(F.lit(1))).alias("on_time_pct"),
    )


def route_punctuality(silver: DataFrame) -> DataFrame:
    """Punctuality per directed route (origin, destination)."""
    return silver.groupBy("origin_station_id", "destination_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_status(schema.DELAYED).alias("delayed"),
        avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
        pct_round2(_count_status(schema.ON_TIME), F.count(F.lit(1))).alias("on_time_pct"),
    )


def route_duration_drift(silver: DataFrame) -> DataFrame:
    """Per route and week, mean run times and how they moved since the week before.

    The week before is the nearest earlier one of the route that has a mean, so a week
    without trains leaves no gap.  Each trip with both scheduled times counts.
    """
    planned = seconds_between(F.col("scheduled_arrival"), F.col("scheduled_departure"))
    actual = seconds_between(F.col("actual_arrival"), F.col("actual_departure"))
    departs = utc_date(F.col("scheduled_departure"))
    week = F.date_sub(departs, F.weekday(departs))
    route = ["origin_station_id", "destination_station_id"]

    def total(seconds: Column) -> Column:
        return F.struct(
            F.sum(seconds).cast("decimal(19,0)").alias("seconds"),
            F.count(seconds).cast("decimal(19,0)").alias("trips"),
        )

    weeks = (
        silver.where(planned.isNotNull())
        .groupBy(*route, week.alias("week_start"))
        .agg(total(planned).alias("scheduled"), total(actual).alias("actual"))
    )
    earlier = (
        Window.partitionBy(*route).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    )

    def mean(now: str) -> Column:
        return round_ratio2(F.col(f"{now}.seconds"), F.col(f"{now}.trips") * 60)

    def drift(now: str) -> Column:
        known = F.when(F.col(f"{now}.trips") > 0, F.col(now))
        before = F.last(known, ignorenulls=True).over(earlier)
        difference = known["seconds"] * before["trips"] - before["seconds"] * known["trips"]
        return round_ratio2(difference, known["trips"] * before["trips"] * 60)

    return weeks.select(
        *route,
        "week_start",
        F.col("scheduled.trips").cast("long").alias("trips"),
        mean("scheduled").alias("scheduled_minutes"),
        drift("scheduled").alias("scheduled_drift"),
        F.col("actual.trips").cast("long").alias("actual_trips"),
        mean("actual").alias("actual_minutes"),
        drift("actual").alias("actual_drift"),
    )


def departure_delay_seconds(df: DataFrame) -> Column:
    return seconds_between(F.col("actual_departure"), F.col("scheduled_departure"))


def hourly_departure_delay(silver: DataFrame, late_after_min: int = 5) -> DataFrame:
    """Average departure delay by UTC hour of the scheduled departure."""
    rows = silver.filter(
        F.col("scheduled_departure").isNotNull() & F.col("actual_departure").isNotNull()
    ).select(
        utc_hour(F.col("scheduled_departure")).alias("hour_utc"),
        seconds_between(F.col("actual_departure"), F.col("scheduled_departure")).alias("dep_s"),
    )
    return rows.groupBy("hour_utc").agg(
        F.count(F.lit(1)).alias("trips"),
        # mean of s / 60 minutes = sum(s) / (60 n), rounded from the exact value
        round_ratio2(F.sum("dep_s"), F.count(F.lit(1)) * F.lit(60)).alias("avg_departure_delay"),
        F.count(F.when(F.col("dep_s") > late_after_min * 60, 1)).alias("late_departures"),
    )


def train_number_punctuality(silver: DataFrame) -> DataFrame:
    """Punctuality per scheduled service (operator, train number)."""
    return (
        silver.filter(F.col("train_number").isNotNull())
        .groupBy("operator", "train_number")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            _count_status(schema.DELAYED).alias("delayed"),
            pct_round2(_count_status(schema.DELAYED), F.count(F.lit(1))).alias("delayed_pct"),
            avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
    )


def departure_vs_arrival_delay(silver: DataFrame) -> DataFrame:
    """Per trip row: departure delay, arrival delay and minutes made up en route."""
    complete = silver.filter(
        F.col("trip_id").isNotNull()
        & F.col("scheduled_departure").isNotNull()
        & F.col("actual_departure").isNotNull()
        & F.col("scheduled_arrival").isNotNull()
        & F.col("actual_arrival").isNotNull()
    )
    dep = seconds_between(F.col("actual_departure"), F.col("scheduled_departure"))
    arr = seconds_between(F.col("actual_arrival"), F.col("scheduled_arrival"))
    return complete.select(
        "trip_id",
        "operator",
        round_ratio2(dep, F.lit(60)).alias("departure_delay"),
        round_ratio2(arr, F.lit(60)).alias("arrival_delay"),
        round_ratio2(dep - arr, F.lit(60)).alias("recovered_minutes"),
    )


def passenger_weighted_delay(silver: DataFrame) -> DataFrame:
    """Delay per operator weighted by passengers carried."""
    usable = (
        F.col("delay_minutes").isNotNull()
        & F.col("passengers_count").isNotNull()
        & (F.col("passengers_count") > 0)
    )
    weighted = F.sum(
        F.when(usable, F.col("delay_minutes").cast("decimal(38,6)") * F.col("passengers_count"))
    )
    weight = F.sum(F.when(usable, F.col("passengers_count")))
    return silver.groupBy("operator").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passengers_count").alias("passengers"),
        round_ratio2(weighted, weight).alias("weighted_delay_minutes"),
    )


def station_operator_matrix(silver: DataFrame) -> DataFrame:
    """Trips, delayed trips and average delay per (station, operator)."""
    return silver.groupBy("current_station_id", "operator").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_status(schema.DELAYED).alias("delayed"),
        avg_round2(F.col("delay_minutes")).alias("avg_delay_minutes"),
    )


def delay_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 delay per operator (rank error <= n/accuracy)."""
    pct = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.filter(F.col("delay_minutes").isNotNull())
        .groupBy("operator")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
        .select(
            "operator",
            "n",
            F.col("p")[0].alias("p50"),
            F.col("p")[1].alias("p90"),
            F.col("p")[2].alias("p99"),
        )
    )


def sample_trips(silver: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by its values and ``seed``.

    Equal rows are numbered, and each is decided by its number, so the same rows give the
    same sample however they are stored or read.
    """
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    row = F.xxhash64(F.lit(int(seed)), *[F.struct(F.col(c).isNull(), c) for c in silver.columns])
    chance = F.pmod(F.xxhash64("_row", "_copy"), F.lit(1 << 52)) / float(1 << 52)
    return (
        silver.withColumn("_row", row)
        .withColumn("_copy", copy)
        .where(chance < float(fraction))
        .drop("_row", "_copy")
    )


def expected_status(delay: Column, threshold: int = schema.DEFAULT_THRESHOLD_MIN) -> Column:
    return (
        F.when(delay.isNull(), F.lit(schema.UNKNOWN))
        .when(delay > F.lit(threshold), F.lit(schema.DELAYED))
        .otherwise(F.lit(schema.ON_TIME))
    )


def silver_status_consistency(
    silver: DataFrame, threshold: int = schema.DEFAULT_THRESHOLD_MIN
) -> DataFrame:
    """Silver rows whose status or delayed flag disagrees with the delay."""
    delay = F.col("delay_minutes")
    exp_status = expected_status(delay, threshold)
    exp_flag = F.when(delay.isNotNull(), delay > F.lit(threshold))
    bad = ~F.col("delay_status").eqNullSafe(exp_status) | ~F.col("is_delayed").eqNullSafe(exp_flag)
    return silver.filter(bad).select(
        "trip_id",
        "delay_minutes",
        "delay_status",
        "is_delayed",
        exp_status.alias("expected_status"),
    )


def silver_partition_stats(silver: DataFrame) -> DataFrame:
    """Rows, distinct trips, misfiled rows and latest load per trip date."""
    misfiled = ~F.col("trip_date").eqNullSafe(utc_date(F.col("event_timestamp")))
    return silver.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("trip_id").alias("trips"),
        F.count(F.when(misfiled, 1)).alias("misfiled"),
        F.max("processed_at").alias("last_processed"),
    )
