"""Fold a Bronze stream into Silver incrementally (newest mode).

Each micro-batch runs the full load logic on its own rows -- parse,
quarantine, temporal guard, delay rule, latest per trip -- and merges the
result in newest mode into the Silver version left by the previous batch,
committing version ``batch_id + 1``.  Because the merge keeps the newest row
per trip whatever the arrival order, late and out-of-order updates end in the
same state as one full load; no watermark drops anything.  After each commit
the batch publishes the headline punctuality of the new version and an alert
for each trip that is DELAYED in it for the first time, both keyed by batch id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schema, session
from triplake.operators import metrics
from triplake.plans import load
from triplake.sources import fs, storage
from triplake.streaming.sources import batch_folder, latest_batch

PUNCTUALITY = "stream_punctuality"
ALERTS = "stream_delay_alerts"


ALERT_FIELDS = "trip_id string, delay_minutes double, operator string, current_station_id string, event_timestamp timestamp"


def newly_delayed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Trips DELAYED in ``after`` whose row in ``before`` was not DELAYED or absent."""
    was = (
        before.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max(F.col("delay_status") == schema.DELAYED).alias("_was_delayed"))
    )
    now = after.filter(F.col("trip_id").isNotNull() & (F.col("delay_status") == schema.DELAYED))
    return (
        now.join(was, "trip_id", "left")
        .filter(~F.coalesce(F.col("_was_delayed"), F.lit(False)))
        .select("trip_id", "delay_minutes", "operator", "current_station_id", "event_timestamp")
    )


def silver_micro_batch(
    df: DataFrame,
    batch_id: int,
    store: storage.SilverStore,
    paths: storage.LakePaths,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
) -> None:
    """Load one micro-batch into Silver version ``batch_id + 1`` and publish results."""
    spark = df.sparkSession
    session.prepare(spark)
    version = batch_id + 1
    result = load.load(
        spark,
        df,
        store,
        paths,
        threshold,
        load_time=dt.datetime.now(dt.timezone.utc),
        mode="newest",
        run_id=f"batch={batch_id:012d}",
        version=version,
    )
    metrics.punctuality(result.silver).write.mode("overwrite").parquet(
        batch_folder(f"{paths.state}/{PUNCTUALITY}", batch_id)
    )
    earlier = emitted_alerts(spark, paths).where(F.col("batch_id") < batch_id)
    alerts = newly_delayed(store.read(0), result.silver).join(earlier, "trip_id", "left_anti")
    alerts.write.mode("overwrite").parquet(batch_folder(f"{paths.state}/{ALERTS}", batch_id))


def start_silver_stream(
    bronze_stream: DataFrame,
    store: storage.SilverStore,
    paths: storage.LakePaths,
    checkpoint: str,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
    available_now: bool = True,
):
    """Start the incremental load; ``store`` must already hold a starting version 0."""
    writer = bronze_stream.writeStream.foreachBatch(
        lambda df, bid: silver_micro_batch(df, bid, store, paths, threshold)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def emitted_alerts(spark: SparkSession, paths: storage.LakePaths) -> DataFrame:
    """Every alert with the id of the micro-batch that emitted it: one a trip.

    A trip DELAYED from the start gives none.
    """
    path = f"{paths.state}/{ALERTS}"
    fields = f"{ALERT_FIELDS}, batch_id bigint"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(path)


def standing_alerts(spark: SparkSession, paths: storage.LakePaths, silver: DataFrame) -> DataFrame:
    """Alerts whose trip is still DELAYED in ``silver``, with its values there."""
    columns = emitted_alerts(spark, paths).drop("batch_id").columns
    delayed = silver.where(F.col("delay_status") == schema.DELAYED).select(*columns)
    return delayed.join(emitted_alerts(spark, paths), "trip_id", "left_semi")


def latest_punctuality(spark: SparkSession, paths: storage.LakePaths) -> DataFrame:
    """The punctuality row published by the last committed micro-batch."""
    return latest_batch(spark.read.parquet(f"{paths.state}/{PUNCTUALITY}"))
