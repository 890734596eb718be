"""Stream sources: tables laid out as file sequences, read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stage_as_files(df: DataFrame, path: str, files: int, order_by: str | None = None) -> None:
    """Append ``df`` to ``path`` as ``files`` Parquet files (range-split by ``order_by``).

    Used to replay an existing table as a stream source; a later call can
    add more files that a restarted stream then picks up.  Rows that are equal in
    ``order_by`` may lie in several files, so a large day doesn't make a large file.
    """
    spread = F.xxhash64(*df.columns)
    out = df.repartitionByRange(files, order_by, spread) if order_by else df.repartition(files)
    out.write.mode("append").parquet(path)


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """A Parquet file stream with a fixed schema (no inference)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def received_schema() -> T.StructType:
    """Schema of raw request rows."""
    return T.StructType(
        [
            T.StructField("payload_id", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("source", T.StringType()),
            T.StructField("content_type", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    )


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:012d}"


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the highest batch_id only."""
    top = df.agg(F.max("batch_id").alias("_top"))
    return df.join(top, df["batch_id"] == top["_top"]).drop("_top", "batch_id")
