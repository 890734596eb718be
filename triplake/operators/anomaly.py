"""Flag telemetry updates whose timing or values look implausible.

Each valid Bronze update is scored against robust statistics of its peers:

* ``delay``: its delay (minutes) against its route's (origin, destination)
  delays;
* ``duration``: its scheduled run time against its route's run times;
* ``passengers``: its passenger count against its station's counts;
* ``report_time``: its event time more than ``max_report_gap_h`` hours away
  from its scheduled departure-to-arrival window (a clock or feed fault).

A value is an outlier when it lies more than ``k`` interquartile ranges
outside its group's quartiles, where the quartiles of a group are
blended with those of all rows: a group of ``prior`` rows counts half.
Quartiles come from ``percentile_approx`` (fixed-size sketches merged across
tasks), so a hub station or busy route costs no more memory than any other;
the per-group tables are joined back on the group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.timeparse import seconds_between


def _bounds(df: DataFrame, keys: list[str], value: str, k: float, prior: int, tag: str) -> DataFrame:
    q = F.percentile_approx(F.col(value), [0.25, 0.75], 10000)
    stats = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(q.alias("own"), F.count(F.lit(1)).alias("n"))
    )
    # One row, so its broadcast is bounded.
    stats = stats.join(F.broadcast(df.agg(q.alias("all"))))
    blended = F.zip_with("own", "all", lambda x, y: (x * F.col("n") + y * prior) / (F.col("n") + prior))
    stats = stats.withColumn("q", blended)
    iqr = F.col("q")[1] - F.col("q")[0]
    return stats.select(
        *[F.col(c).alias(f"{c}_{tag}") for c in keys],
        (F.col("q")[0] - F.lit(k) * iqr).alias(f"lo_{tag}"),
        (F.col("q")[1] + F.lit(k) * iqr).alias(f"hi_{tag}"),
    )


def _join_bounds(df: DataFrame, bounds: DataFrame, keys: list[str], tag: str) -> DataFrame:
    cond = None
    for c in keys:
        e = F.col(c).eqNullSafe(F.col(f"{c}_{tag}"))
        cond = e if cond is None else cond & e
    return df.join(bounds, cond, "left").drop(*[f"{c}_{tag}" for c in keys])


def _outside(value: str, tag: str) -> Column:
    v = F.col(value)
    return F.coalesce((v < F.col(f"lo_{tag}")) | (v > F.col(f"hi_{tag}")), F.lit(False))


def anomalous_events(
    rows: DataFrame,
    k: float = 3.0,
    prior: int = 20,
    max_report_gap_h: float = 24.0,
) -> DataFrame:
    """Valid, delay-annotated updates (Silver columns) flagged with reasons."""
    feats = rows.withColumns(
        {
            "_duration_min": seconds_between(F.col("scheduled_arrival"), F.col("scheduled_departure")) / 60.0,
            "_passengers": F.col("passengers_count").cast("double"),
        }
    )
    route = ["origin_station_id", "destination_station_id"]
    station = ["current_station_id"]
    b_delay = _bounds(feats, route, "delay_minutes", k, prior, "d")
    b_dur = _bounds(feats, route, "_duration_min", k, prior, "r")
    b_pax = _bounds(feats, station, "_passengers", k, prior, "p")
    scored = _join_bounds(feats, b_delay, route, "d")
    scored = _join_bounds(scored, b_dur, route, "r")
    scored = _join_bounds(scored, b_pax, station, "p")

    gap = F.lit(max_report_gap_h * 3600)
    ev = F.unix_seconds("event_timestamp")
    start = F.unix_seconds("scheduled_departure")
    end = F.coalesce(F.unix_seconds("scheduled_arrival"), start)
    far = F.coalesce((ev < start - gap) | (ev > end + gap), F.lit(False))

    reasons = F.array_compact(
        F.array(
            F.when(_outside("delay_minutes", "d"), F.lit("delay")),
            F.when(_outside("_duration_min", "r"), F.lit("duration")),
            F.when(_outside("_passengers", "p"), F.lit("passengers")),
            F.when(far, F.lit("report_time")),
        )
    )
    return (
        scored.withColumn("reasons", reasons)
        .filter(F.size("reasons") > 0)
        .select(
            "trip_id",
            "event_id",
            "event_timestamp",
            "current_station_id",
            "origin_station_id",
            "destination_station_id",
            "delay_minutes",
            "passengers_count",
            "reasons",
        )
    )
