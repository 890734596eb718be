"""The contract gate over a stream of request bodies.

Each micro-batch is judged exactly like a batch (the gate is stateless per
request) and stored as a load of its own next to those of batch runs; what it
stored is overwritten if the micro-batch is replayed.  The checkpoint
records which files each batch consumed, so a restart neither repeats nor
loses a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import session
from triplake.functions.timeparse import utc_hour_start
from triplake.operators import contract as C
from triplake.plans.gate import store_requests
from triplake.sources import fs, storage
from triplake.streaming.sources import batch_folder

GATE_BOARD = "gate_stream"
SCOREBOARD = "stream_scoreboard"
DLQ_MONITOR = "stream_dlq_monitor"


def gate_micro_batch(df: DataFrame, batch_id: int, paths: storage.LakePaths) -> None:
    """Store one micro-batch's accepted events and rejects, and its scoreboard."""
    session.prepare(df.sparkSession)
    board_path = batch_folder(f"{paths.state}/{GATE_BOARD}", batch_id)
    store_requests(df, paths, f"stream-{batch_id:012d}", board_path)


def start_gate_stream(
    requests_stream: DataFrame, paths: storage.LakePaths, checkpoint: str, available_now: bool = True
):
    """Start the gate over a streaming DataFrame of request rows."""
    writer = requests_stream.writeStream.foreachBatch(
        lambda df, bid: gate_micro_batch(df, bid, paths)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def gate_results(spark: SparkSession, paths: storage.LakePaths) -> DataFrame:
    """Per-request scoreboard over every committed micro-batch."""
    return spark.read.parquet(f"{paths.state}/{GATE_BOARD}").select(
        "payload_id", "received", "accepted", "rejected"
    )


def running_scoreboard(requests_stream: DataFrame) -> DataFrame:
    """Streaming aggregation: running totals per source (state in the checkpoint)."""
    judged = C.judged_elements(requests_stream, keep_empty=True)
    return C.verdict_counts(judged, "source").select(
        "source", "requests", "received", "accepted", "rejected", "malformed"
    )


def start_scoreboard_stream(
    requests_stream: DataFrame, paths: storage.LakePaths, checkpoint: str, available_now: bool = True
):
    """Publish the full running scoreboard after every micro-batch."""
    target = f"{paths.state}/{SCOREBOARD}"

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(target, batch_id))

    writer = (
        running_scoreboard(requests_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rejected_per_hour(df: DataFrame) -> DataFrame:
    """Rejected elements and distinct requests per (hour window, reason) of a batch."""
    judged = C.judged_elements(df)
    rej = judged.filter(F.col("verdict") != "accepted")
    return rej.groupBy(
        utc_hour_start(F.col("received_at")).alias("window_start"), F.col("verdict").alias("reason_code")
    ).agg(F.count(F.lit(1)).alias("rejected"), F.countDistinct("payload_id").alias("requests"))


def start_dlq_monitor_stream(
    requests_stream: DataFrame, paths: storage.LakePaths, checkpoint: str, available_now: bool = True
):
    """Maintain hourly reject counts by reason as a versioned state table.

    Each micro-batch adds its own counts to the state left by the previous
    batch and writes the sum as the state of this batch id.  A request lies
    wholly inside one micro-batch, so per-batch distinct request counts add
    up exactly; late requests update their own (old) hour.
    """
    root = f"{paths.state}/{DLQ_MONITOR}"

    def fold(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        session.prepare(spark)
        counts = rejected_per_hour(df)
        previous = _previous_state(spark, root, batch_id)
        if previous is not None:
            counts = counts.unionByName(previous).groupBy("window_start", "reason_code").agg(
                F.sum("rejected").alias("rejected"), F.sum("requests").alias("requests")
            )
        counts.write.mode("overwrite").parquet(batch_folder(root, batch_id))

    writer = requests_stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _previous_state(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    done = sorted(
        int(n.split("=")[1])
        for n in fs.list_children(spark, root)
        if n.startswith("batch_id=") and fs.exists(spark, f"{root}/{n}/_SUCCESS")
    )
    older = [b for b in done if b < batch_id]
    if not older:
        return None
    return spark.read.parquet(batch_folder(root, older[-1]))
