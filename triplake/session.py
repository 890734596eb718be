"""Session settings the jobs rely on, and the shared work folder.

Jobs receive a session they do not own, so each job entry point calls
:func:`prepare` to pin the few settings its semantics depend on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings whose values change results, not just speed.
REQUIRED_CONF = {
    # All instants are rendered and bucketed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a key keeps its last occurrence.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Python functions receive rows in batches of at most this size, so that long
# texts don't add up to more than a task's memory.
ARROW_BATCH_BYTES = 4 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the result-affecting settings, bound batches and enable adaptive execution."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    This is ``spark.checkpoint.dir`` when the cluster names one (also used by
    ``DataFrame.checkpoint``).  Only when it is unset, as in a local test
    session, a folder under the SQL warehouse is used and registered as the
    checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_triplake_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/triplake/{purpose}-{uuid.uuid4().hex[:12]}"
