"""The contract gate as a job: split, judge, store, report.

Bodies are judged once and feed every sink: accepted events go to Bronze by
ingest day, rejects to the dead-letter store by day and reason, and a receipt for
each request is written next to them.  A bad element never fails its
request or batch: verdicts are column values, not exceptions.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import contract as C
from triplake.sources import storage


def store_requests(
    requests: DataFrame, paths: storage.LakePaths, load_id: str, board_path: str
) -> None:
    """Judge ``requests`` and store every element, and a receipt for each request.

    Whatever an earlier run with the same ``load_id`` stored is replaced.
    """
    elements = C.stored_elements(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = elements.where("event is not null").select("ingest_date", "record_key", "event.*")
        storage.append_bronze(accepted, paths.bronze, load_id=load_id)
        key = F.col("record_key").alias("dlq_key")
        rejected = elements.where("envelope is not null").select("ingest_date", key, "envelope.*")
        storage.append_dlq(rejected, paths.schema_dlq, load_id)
        C.receipts(elements).write.mode("overwrite").parquet(board_path)
    finally:
        elements.unpersist()


def gate_batch(
    spark: SparkSession, requests: DataFrame, paths: storage.LakePaths, run_id: str | None = None
) -> DataFrame:
    """Store ``requests`` and return a receipt for each (see ``contract.receipts``).

    Running a ``run_id`` again replaces all that it stored, so a failed run can
    be repeated.  Without one the requests are always added.
    """
    run_id = run_id or uuid.uuid4().hex
    board_path = f"{paths.state}/gate_scoreboard/run={run_id}"
    store_requests(requests, paths, f"run-{run_id}", board_path)
    return spark.read.parquet(board_path)
