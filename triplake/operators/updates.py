"""What a trip's sequence of updates tells: its states over time, when each was known,
and how long trains stay at stations.

Every job first reduces equal or competing updates by a plain aggregation, which each
task starts on its own rows; the windows over trips then see few rows for each trip,
however often its updates were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import schema
from triplake.functions.numeric import avg_round2, pct_round2, round_ratio2

DEFAULT_HORIZONS = (0, 1, 7, 30)


def _winner(*order: str) -> Column:
    """The row that is greatest in these columns (null lowest), as one struct."""
    return F.max(F.struct(*order)).alias("best")


def late_data_restatement(
    rows: DataFrame, horizons: tuple[int, ...] = DEFAULT_HORIZONS
) -> DataFrame:
    """Each day's punctuality as it was known some days later.

    ``rows`` are updates with their delay (see ``rules.delay_rule``) and ingest_date.  An
    update stands for its trip from the day it is stored until a better one is.  Finding
    that day once for each update answers all horizons at the same time.
    """
    known = rows.groupBy("trip_id", "ingest_date").agg(
        _winner("event_timestamp", "event_id", "delay_minutes", "delay_status", "trip_date")
    )
    better = (
        Window.partitionBy("trip_id")
        .orderBy(F.desc("best"), "ingest_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = known.select("best.*", "ingest_date", F.min("ingest_date").over(better).alias("replaced"))
    horizon = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days")
    each = spans.select("*", horizon)
    day = F.date_add("trip_date", F.col("horizon_days"))
    stands = (F.col("ingest_date") <= day) & F.coalesce(day < F.col("replaced"), F.lit(True))

    def standing(value: Column) -> Column:
        return F.when(stands, value)

    status = F.col("delay_status")
    trips = F.count(standing(F.lit(1)))
    counted = each.groupBy("trip_date", "horizon_days").agg(
        trips.alias("trips"),
        F.count(standing(F.when(status == schema.DELAYED, 1))).alias("delayed"),
        avg_round2(standing(F.col("delay_minutes"))).alias("avg_delay_minutes"),
        pct_round2(F.count(standing(F.when(status == schema.ON_TIME, 1))), trips).alias("on_time_pct"),
    )
    # Days that only updates since replaced speak of.
    days = rows.select("trip_date").distinct().select("trip_date", horizon)
    return days.join(counted, ["trip_date", "horizon_days"], "left").na.fill(0, ["trips", "delayed"])


def trip_status_history(rows: DataFrame) -> DataFrame:
    """From when to when each trip was on time, delayed or unknown, without gaps.

    Of the updates for one moment only the greatest event_id counts, then the greatest
    delay.  A run of equal status is one period; the last one is open.
    """
    each = rows.groupBy("trip_id", "event_timestamp").agg(
        _winner("event_id", "delay_minutes", "delay_status")
    )
    order = Window.partitionBy("trip_id").orderBy("event_timestamp")
    status = F.col("best.delay_status")
    changed = F.lag(status).over(order).eqNullSafe(status)
    marked = each.select(
        "trip_id", "event_timestamp", "best.*", (~changed).cast("long").alias("change")
    )
    numbered = marked.withColumn("period", F.sum("change").over(order))
    periods = numbered.groupBy("trip_id", "period").agg(
        F.min("delay_status").alias("delay_status"),
        F.min("event_timestamp").alias("valid_from"),
        F.count("*").alias("updates"),
        F.max("delay_minutes").alias("max_delay_minutes"),
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("trip_id").orderBy("period"))
    return periods.select(
        "trip_id",
        "period",
        "delay_status",
        "valid_from",
        next_from.alias("valid_to"),
        "updates",
        "max_delay_minutes",
    )


def station_dwell_times(valid: DataFrame) -> DataFrame:
    """Per station, how long it takes from an update there to the trip's next one.

    The interval is a stay if the next update names the same station, else a move.
    ``valid`` are updates that passed the temporal guard; equal ones count once.
    """
    keys = ["trip_id", "event_timestamp", "event_id", "current_station_id"]
    order = Window.partitionBy("trip_id").orderBy(*keys[1:])
    seconds = F.unix_seconds("event_timestamp")
    steps = valid.select(*keys).distinct().select(
        "current_station_id",
        (F.lead("current_station_id").over(order) == F.col("current_station_id")).alias("stays"),
        (F.lead(seconds).over(order) - seconds).alias("seconds"),
    )
    stay = F.when(F.col("stays"), F.col("seconds"))
    move = F.when(~F.col("stays"), F.col("seconds"))

    def minutes(total: Column, count: Column | int = 1) -> Column:
        return round_ratio2(total, F.lit(60) * count)

    return (
        steps.where("seconds is not null")
        .groupBy("current_station_id")
        .agg(
            F.count(stay).alias("stays"),
            minutes(F.sum(stay), F.count(stay)).alias("avg_stay_minutes"),
            minutes(F.max(stay)).alias("max_stay_minutes"),
            F.count(move).alias("moves"),
            minutes(F.sum(move), F.count(move)).alias("avg_move_minutes"),
        )
    )
