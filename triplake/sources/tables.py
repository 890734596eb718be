"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from triplake import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events with the declared schema; a missing table is an empty one."""
    try:
        df = read_table(spark, data_dir, "bronze_events")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema.BRONZE_SCHEMA)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.BRONZE_SCHEMA])


def read_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver table in its 20-column order."""
    df = read_table(spark, data_dir, "silver_trips")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.SILVER_SCHEMA])
