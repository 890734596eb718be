"""A feed of trips whose state changes while updates stream in.

Spark's state store keeps the newest update of every trip, in order of the stream's
checkpoint, with the time of the micro-batch that brought it.  A micro-batch publishes the
trips whose newest update it brought, once each.  Late and repeated updates lose against what
is stored and publish nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schema, session
from triplake.operators import rules
from triplake.sources import fs, storage
from triplake.streaming.sources import batch_folder

FEED = "trip_changes"
STARTS = "trip_starts"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

PUBLISHED = ["event_timestamp", "event_id", "current_station_id", "delay_minutes", "delay_status"]
# The greatest of these is the newest; null is lowest.
_ORDER = ["event_timestamp", "event_id", "delay_minutes", "current_station_id", "delay_status"]


def _starting_states(silver: DataFrame, path: str) -> DataFrame:
    """The newest row of every trip when the feed began, stored by its first run."""
    spark = silver.sparkSession
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        newest = F.max(F.struct(*_ORDER)).alias("start")
        trips = silver.where("trip_id is not null").groupBy("trip_id").agg(newest)
        trips.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _changed(newest: DataFrame, starts: DataFrame, published: DataFrame) -> DataFrame:
    """Rows of ``newest`` that change what is known of their trip.

    At equal times an update replaces a row of the starting table.  One that equals it changes
    something only if another state was published in between.
    """
    known = published.select("trip_id").distinct().withColumn("is_published", F.lit(True))
    rows = newest.join(starts, "trip_id", "left").join(known, "trip_id", "left")
    at = F.col("start.event_timestamp")
    same = F.lit(True)
    for c in PUBLISHED:
        same = same & F.col(c).eqNullSafe(F.col(f"start.{c}"))
    began_so = F.col("start").isNotNull() & same & F.col("is_published").isNull()
    return rows.where((at.isNull() | (F.col("event_timestamp") >= at)) & ~began_so)


def start_change_feed(
    bronze_stream: DataFrame,
    silver: DataFrame,
    paths: storage.LakePaths,
    checkpoint: str,
    threshold: int = schema.DEFAULT_THRESHOLD_MIN,
):
    """Publish the trips that each micro-batch of Bronze changes; ``silver`` is the start.

    A repeated micro-batch replaces what it published before.
    """
    spark = bronze_stream.sparkSession
    starts = _starting_states(silver, f"{paths.state}/{STARTS}")
    valid = rules.temporal_valid(rules.usable_parsed(bronze_stream))
    # Within a micro-batch this time is fixed, also when it is repeated.  Of equal updates the
    # first one brought stays.
    earlier = -F.unix_micros(F.current_timestamp())
    updates = rules.delay_rule(valid, threshold).withColumn("brought", earlier)
    newest = updates.groupBy("trip_id").agg(F.max(F.struct(*_ORDER, "brought")).alias("s"))
    changed = newest.where(F.col("s.brought") == earlier)

    def publish(rows: DataFrame, batch_id: int) -> None:
        before = published_changes(rows.sparkSession, paths).where(F.col("batch_id") < batch_id)
        news = _changed(rows.select("trip_id", "s.*"), starts, before)
        target = batch_folder(f"{paths.state}/{FEED}", batch_id)
        news.select("trip_id", *PUBLISHED).write.mode("overwrite").parquet(target)

    # A query keeps the settings it starts with, so others of the session aren't affected.
    provider = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        writer = changed.writeStream.outputMode("update").foreachBatch(publish)
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_PROVIDER, provider)


def published_changes(spark: SparkSession, paths: storage.LakePaths) -> DataFrame:
    """Every published change with the id of its micro-batch."""
    session.prepare(spark)
    path = f"{paths.state}/{FEED}"
    fields = "trip_id string, event_timestamp timestamp, event_id string, current_station_id string, "
    fields += "delay_minutes double, delay_status string, batch_id bigint"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(path)


def net_changes(changes: DataFrame, silver: DataFrame) -> DataFrame:
    """The last published state of each trip, without trips that end as they began."""
    last = changes.groupBy("trip_id").agg(F.max_by(F.struct(*PUBLISHED), "batch_id").alias("s"))
    states = last.select("trip_id", "s.*")
    same = F.lit(True)
    for c in ["trip_id", *PUBLISHED]:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"start.{c}"))
    return states.alias("now").join(silver.alias("start"), same, "left_anti")
