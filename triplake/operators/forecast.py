"""Arrival-delay forecast for trips that have departed but not yet arrived.

The model is a robust per-group shift: a trip's arrival delay is predicted as
its departure delay plus the median "time lost en route" (arrival delay minus
departure delay) of completed trips.  The median of a route is blended with that of
its operator, and this one with that of all trips, by numbers of trips.
Only values known at departure are used.  Group medians come from
``percentile_approx`` (fixed-size sketches, partial aggregation), and the
group tables are small (one row per route), so the model is one pass over
the labelled rows plus three equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.numeric import round_ratio2
from triplake.functions.timeparse import seconds_between

ROUTE_KEYS = ["operator", "origin_station_id", "destination_station_id"]
# The wider group weighs as much as this many trips of the narrower one.
PRIOR_TRIPS = 20


def _dep_s() -> Column:
    return seconds_between(F.col("actual_departure"), F.col("scheduled_departure"))


def _arr_s() -> Column:
    return seconds_between(F.col("actual_arrival"), F.col("scheduled_arrival"))


def labelled_trips(silver: DataFrame) -> DataFrame:
    """Completed trips: departure delay, arrival delay (seconds) and route keys."""
    done = silver.filter(
        F.col("trip_id").isNotNull()
        & F.col("scheduled_departure").isNotNull()
        & F.col("actual_departure").isNotNull()
        & F.col("scheduled_arrival").isNotNull()
        & F.col("actual_arrival").isNotNull()
    )
    return done.select("trip_id", *ROUTE_KEYS, _dep_s().alias("dep_s"), _arr_s().alias("arr_s"))


def departed_trips(silver: DataFrame) -> DataFrame:
    """Trips with a departure but no complete arrival pair."""
    open_ = silver.filter(
        F.col("trip_id").isNotNull()
        & F.col("scheduled_departure").isNotNull()
        & F.col("actual_departure").isNotNull()
        & (F.col("actual_arrival").isNull() | F.col("scheduled_arrival").isNull())
    )
    return open_.select("trip_id", *ROUTE_KEYS, _dep_s().alias("dep_s"))


def fit(labelled: DataFrame) -> dict[str, DataFrame]:
    """Median en-route loss (seconds) per route, per operator and overall."""
    loss = F.col("arr_s") - F.col("dep_s")

    def stats(keys: list[str]) -> DataFrame:
        g = labelled.groupBy(*keys) if keys else labelled.groupBy()
        return g.agg(
            F.percentile_approx(loss, 0.5, 10000).alias("loss"), F.count(F.lit(1)).alias("n")
        )

    return {"route": stats(ROUTE_KEYS), "operator": stats(["operator"]), "all": stats([])}


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"{k}{suffix}") for k in keys], F.col("loss").alias(f"loss{suffix}"), F.col("n").alias(f"n{suffix}"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{k}{suffix}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"{k}{suffix}" for k in keys])


def predict(targets: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """trip_id, departure_delay and predicted_arrival_delay (minutes)."""
    t = _null_safe_join(targets, model["route"], ROUTE_KEYS, "_r")
    t = _null_safe_join(t, model["operator"], ["operator"], "_o")
    # The overall model is exactly one row, so broadcasting it is size-safe.
    overall = model["all"].select(F.col("loss").alias("loss_a"), F.lit(1).alias("_one"))
    t = t.withColumn("_one", F.lit(1)).join(F.broadcast(overall), "_one", "left").drop("_one")
    loss = F.coalesce(F.col("loss_a"), F.lit(0))
    for level in ("o", "r"):
        n = F.coalesce(f"n_{level}", F.lit(0))
        own = F.coalesce(f"loss_{level}", F.lit(0))
        loss = (own * n + loss * PRIOR_TRIPS) / (n + PRIOR_TRIPS)
    loss = F.round(loss).cast("bigint")
    pred_s = F.col("dep_s") + loss
    return t.select(
        "trip_id",
        round_ratio2(F.col("dep_s"), F.lit(60)).alias("departure_delay"),
        round_ratio2(pred_s, F.lit(60)).alias("predicted_arrival_delay"),
    )


def arrival_delay_forecast(silver: DataFrame) -> DataFrame:
    """Forecast arrival delays of departed, not-yet-arrived trips."""
    return predict(departed_trips(silver), fit(labelled_trips(silver)))


def holdout_evaluation(silver: DataFrame, fold: int = 0, folds: int = 5) -> DataFrame:
    """Mean absolute error on a hidden fifth of completed trips (by trip_id hash).

    One row: held_out, model_mae and baseline_mae (predicting arrival delay =
    departure delay), both in minutes.
    """
    lab = labelled_trips(silver)
    hidden = F.pmod(F.xxhash64("trip_id"), F.lit(folds)) == fold
    train, test = lab.filter(~hidden), lab.filter(hidden)
    preds = predict(test.drop("arr_s"), fit(train)).join(
        test.select("trip_id", (F.col("arr_s") / 60).alias("actual")), "trip_id"
    )
    return preds.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg(F.abs(F.col("predicted_arrival_delay") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("departure_delay") - F.col("actual"))).alias("baseline_mae"),
    )
