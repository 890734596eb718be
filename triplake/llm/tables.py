"""Intermediate tables, and connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import new_work_dir


class Workspace:
    """Tables that one run of a job writes to the cluster's shared folder.

    A written table cuts the lineage, so a lost executor costs its own tasks
    and not the steps before.  It also lets Spark split hot keys in the joins
    that read it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.path = new_work_dir(spark, purpose)
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = f"{self.path}/{self._count}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def connected(work: Workspace, links: DataFrame) -> DataFrame:
    """The smallest member of the linked group of every node in ``links``.

    ``links`` has the columns a and b, of one type that can be ordered; the
    result has node and root.  In each turn every node steps to its smallest
    neighbour and the links are drawn anew between the nodes stepped to, until
    none is left.  Links stay rows throughout: a node with very many of them is
    a hot key of plain joins, which adaptive execution splits.
    """
    a, b = F.col("a"), F.col("b")
    left = work.keep(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    nodes = left.select(a.alias("node")).union(left.select(b.alias("node"))).distinct()
    steps = []
    while not left.isEmpty():
        both = left.union(left.select(b.alias("a"), a.alias("b")))
        step = work.keep(
            both.groupBy(a.alias("node")).agg(F.min(b).alias("next")).where("next < node")
        )
        steps.append(step)
        moved = left
        for end in ("a", "b"):
            moved = (
                moved.join(step, F.col(end) == F.col("node"), "left")
                .withColumn(end, F.coalesce("next", end))
                .drop("node", "next")
            )
        left = work.keep(
            moved.where(a != b)
            .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .distinct()
        )
    roots = nodes.withColumn("root", F.col("node"))
    for step in steps:
        step = step.withColumnRenamed("node", "at")
        roots = (
            roots.join(step, F.col("root") == F.col("at"), "left")
            .withColumn("root", F.coalesce("next", "root"))
            .drop("at", "next")
        )
    return roots
