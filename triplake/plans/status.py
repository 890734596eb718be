"""Status board of a lake written by this library.

One row per layer with its record count (records, not files), whether it
exists, and for Silver the current version.  A missing raw or dead-letter
layer reads as 0 records; a missing Silver as null.  Any other read error
propagates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.sources import fs, storage

_ROW = "layer string, records bigint, ready boolean, version int"


def lake_status(spark: SparkSession, paths: storage.LakePaths, bronze_format: str = "json") -> DataFrame:
    """Record counts of Bronze, both dead-letter stores and the current Silver version."""
    parts = []
    layers = [
        ("bronze", paths.bronze, lambda: storage.read_bronze(spark, paths.bronze, bronze_format)),
        ("schema_dlq", paths.schema_dlq, lambda: storage.read_dlq(spark, paths.schema_dlq)),
        ("temporal_dlq", paths.temporal_dlq, lambda: storage.read_temporal_rejects(spark, paths.temporal_dlq)),
    ]
    for name, path, reader in layers:
        if fs.has_data_files(spark, path):
            parts.append(
                reader().agg(
                    F.lit(name).alias("layer"),
                    F.count(F.lit(1)).alias("records"),
                    F.lit(True).alias("ready"),
                    F.lit(None).cast("int").alias("version"),
                )
            )
        else:
            parts.append(spark.createDataFrame([(name, 0, False, None)], _ROW))
    store = storage.SilverStore(spark, paths.silver)
    version = store.current_version()
    if version is None:
        parts.append(spark.createDataFrame([("silver", None, False, None)], _ROW))
    else:
        parts.append(
            store.read(version).agg(
                F.lit("silver").alias("layer"),
                F.count(F.lit(1)).alias("records"),
                F.lit(True).alias("ready"),
                F.lit(version).alias("version"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
