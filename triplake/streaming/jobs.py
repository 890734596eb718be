"""Runnable streaming jobs over a data folder: each replays a table as a stream.

The table is laid out in order as files in a fresh source folder; the
first run consumes the first half, stops, and a restarted run (same
checkpoint) consumes the rest, so every job exercises a stop and a restart.
Each returns the final result, read back from what the stream published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schema, session
from triplake.sources import storage
from triplake.sources.tables import read_bronze_table, read_silver_table, read_table
from triplake.streaming import changes
from triplake.streaming import gate as sgate
from triplake.streaming import silver as ssilver
from triplake.streaming.sources import latest_batch, read_stream, received_schema, stage_as_files

# A staged file has about this many rows at any table size.  A file is read by one task, and
# a request holds many elements to judge.
FILE_ROWS = 50_000
REQUEST_FILE_ROWS = 1_000
# A backlog is caught up in at most this many micro-batches, each of many files.  Every one of
# them also works on the state so far, which grows with the table as well: if their number grew
# too, the work would grow with the square of the table.
BACKLOG_BATCHES = 4


def _two_phase(
    spark: SparkSession, table: DataFrame, order_by: str, start, purpose: str, schema_, file_rows: int = FILE_ROWS
):
    """Stage ``table`` in two phases and run ``start(stream, checkpoint)`` after each."""
    paths = storage.LakePaths(session.new_work_dir(spark, purpose))
    src = f"{paths.root}/source"
    checkpoint = f"{paths.root}/checkpoint"
    middle = table.agg(F.percentile_approx(order_by, 0.5)).first()[0]
    late = F.coalesce(F.col(order_by) > F.lit(middle), F.lit(False))
    for part in (table.where(~late), table.where(late)):
        files = part.count() // file_rows + 1
        stage_as_files(part, src, files, order_by)
        query = start(read_stream(spark, src, schema_, -(-files // BACKLOG_BATCHES)), paths, checkpoint)
        query.awaitTermination()
    return paths


def _requests(spark, data_dir):
    session.prepare(spark)
    req = read_table(spark, data_dir, "ingest_requests")
    return req.select(*[f.name for f in received_schema()])


def _stream_requests(spark: SparkSession, data_dir: str, start, purpose: str):
    requests = _requests(spark, data_dir)
    return _two_phase(spark, requests, "received_at", start, purpose, received_schema(), REQUEST_FILE_ROWS)


def ingest_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate ingest_requests as a stream with a restart; per-request results."""
    paths = _stream_requests(spark, data_dir, sgate.start_gate_stream, "gate-stream")
    return sgate.gate_results(spark, paths)


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-source totals from a streamed gate, after the last micro-batch."""
    paths = _stream_requests(spark, data_dir, sgate.start_scoreboard_stream, "scoreboard")
    rows = spark.read.parquet(f"{paths.state}/{sgate.SCOREBOARD}")
    return latest_batch(rows)


def stream_dlq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rejected-element counts by reason, maintained across micro-batches."""
    paths = _stream_requests(spark, data_dir, sgate.start_dlq_monitor_stream, "dlq-monitor")
    rows = spark.read.parquet(f"{paths.state}/{sgate.DLQ_MONITOR}")
    return latest_batch(rows)


def _silver_stream(spark: SparkSession, data_dir: str, purpose: str):
    session.prepare(spark)
    bronze = read_bronze_table(spark, data_dir)
    start_silver = read_silver_table(spark, data_dir)
    holder = {}

    def start(stream, paths, checkpoint):
        store = holder.get("store")
        if store is None:
            store = storage.SilverStore(spark, paths.silver)
            store.write_version(start_silver, 0)
            holder["store"] = store
        return ssilver.start_silver_stream(stream, store, paths, checkpoint)

    paths = _two_phase(spark, bronze, "ingest_date", start, purpose, schema.BRONZE_SCHEMA)
    return paths, holder["store"]


def bronze_to_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final Silver after streaming all of Bronze (newest mode) from silver_trips."""
    _, store = _silver_stream(spark, data_dir, "silver-stream")
    return store.read()


def stream_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality published after the last micro-batch of the streaming load."""
    paths, _ = _silver_stream(spark, data_dir, "punctuality-stream")
    return ssilver.latest_punctuality(spark, paths)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that ended DELAYED after the stream and were not DELAYED at the start."""
    paths, store = _silver_stream(spark, data_dir, "alerts-stream")
    return ssilver.standing_alerts(spark, paths, store.read())


def trip_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the feed of changed trips last said of each, after streaming all of Bronze."""
    session.prepare(spark)
    silver = read_silver_table(spark, data_dir)

    def start(stream, paths, checkpoint):
        return changes.start_change_feed(stream, silver, paths, checkpoint)

    bronze = read_bronze_table(spark, data_dir)
    paths = _two_phase(spark, bronze, "ingest_date", start, "change-feed", schema.BRONZE_SCHEMA)
    return changes.net_changes(changes.published_changes(spark, paths), silver)
