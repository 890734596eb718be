"""Silver as a catalog table that merges change in place, one date partition at a time.

A merge reads and writes only the dates it touches; the files of all others stay as they
are.  The merged rows are written next to the table first.  Only then do they replace
the table's partitions, so a merge that fails on the way can be finished from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schema
from triplake.operators import state

# The partition column comes last in a catalog table.
COLUMNS = [c for c in schema.SILVER_COLUMNS if c != "trip_date"] + ["trip_date"]


def create_silver(spark: SparkSession, table: str) -> None:
    """Create the Silver table if it is missing, partitioned by trip_date.

    An overwrite of such a table replaces only the dates of the new rows.
    """
    types = {f.name: f.dataType.simpleString() for f in schema.SILVER_SCHEMA}
    columns = ", ".join(f"{c} {types[c]}" for c in COLUMNS)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (trip_date)"
    )


def replace_dates(rows: DataFrame, table: str) -> None:
    """Put ``rows`` in place of the dates that they have; other dates stay as they are.

    Other tables than those of :func:`create_silver` are refused, as an overwrite would
    remove all their dates.
    """
    definition = rows.sparkSession.sql(f"SHOW CREATE TABLE {table}").first()[0]
    if "partitionoverwritemode" not in definition.lower():
        raise ValueError(f"{table} doesn't keep its other dates when some are overwritten")
    ordered = rows.select(*COLUMNS).hint("rebalance", "trip_date")
    ordered.sortWithinPartitions("trip_date", "trip_id").write.insertInto(table, overwrite=True)


def _drop_dates(spark: SparkSession, table: str, dates: list) -> None:
    """Remove partitions whose rows have all moved to other dates."""
    for date in dates:
        value = "null" if date is None else f"DATE '{date}'"
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (trip_date = {value})")


def _on_dates(dates: list) -> Column:
    """Whether a row has one of some dates, in a form that prunes partitions."""
    known = F.col("trip_date").isin([d for d in dates if d is not None])
    return known | F.col("trip_date").isNull() if None in dates else known


def changes_by_date(target: DataFrame, source: DataFrame) -> DataFrame:
    """Per trip_date: rows before, those removed and written by a merge, rows after.

    ``source`` has one row a trip.  It takes the place of every row of its trip in
    ``target``, so a repeated trip is removed and written once for each of its rows.
    """
    new = source.select("trip_id", F.col("trip_date").alias("new_date"))
    held = target.select("trip_id", "trip_date").join(new, "trip_id")
    # Trips that are new to the table are written once.
    added = new.join(target.select("trip_id"), "trip_id", "left_anti")

    def counted(rows: DataFrame, date: str, name: str) -> DataFrame:
        zeros = {n: F.lit(0).cast("long") for n in ("rows_before", "removed", "written")}
        return rows.groupBy(F.col(date).alias("trip_date")).agg(
            *[(F.count("*") if n == name else F.max(zero)).alias(n) for n, zero in zeros.items()]
        )

    parts = counted(target, "trip_date", "rows_before")
    for rows, date, name in (
        (held, "trip_date", "removed"),
        (held, "new_date", "written"),
        (added, "new_date", "written"),
    ):
        parts = parts.unionByName(counted(rows, date, name))
    before, removed, written = (F.sum(n) for n in ("rows_before", "removed", "written"))
    return parts.groupBy("trip_date").agg(
        before.alias("rows_before"),
        removed.alias("removed"),
        written.alias("written"),
        (before - removed + written).alias("rows_after"),
    )


def not_stale(target: DataFrame, source: DataFrame) -> DataFrame:
    """The rows of ``source`` that aren't older than their trip's rows in ``target``."""
    held = target.select("trip_id", "event_timestamp").alias("t")
    newer = (F.col("t.trip_id") == F.col("s.trip_id")) & (
        F.col("t.event_timestamp") > F.col("s.event_timestamp")
    )
    return source.alias("s").join(held, newer, "left_anti")


def merge_in_place(
    spark: SparkSession, table: str, source: DataFrame, work_dir: str, keep_newer: bool = False
) -> DataFrame:
    """Merge updates, one a trip, into the Silver table and report each date's changes.

    Rows of the same trip are replaced, whatever their date; new trips are added.  With
    ``keep_newer``, updates older than what the table has are left out.  ``work_dir`` is a
    new folder that the merge writes to; its ``merged`` table can be handed to
    :func:`replace_dates` again if the last step was cut short.
    """

    def keep(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work_dir}/{name}")

    create_silver(spark, table)
    target = spark.table(table)
    updates = source.where("trip_id is not null").select(*schema.SILVER_COLUMNS)
    updates = keep(not_stale(target, updates) if keep_newer else updates, "updates")
    report = keep(changes_by_date(target, updates), "report")
    # One row for each date.
    touched = report.where("removed + written > 0").collect()
    dates = [row["trip_date"] for row in touched]
    merged = state.upsert_replace(target.where(_on_dates(dates)), updates)
    merged = keep(merged.select(*schema.SILVER_COLUMNS), "merged")
    if dates:
        replace_dates(merged, table)
        _drop_dates(spark, table, [row["trip_date"] for row in touched if row["rows_after"] == 0])
    return report
