"""Silver exposed as a named SQL view, fixed on one version until refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.sources.storage import SilverNotReady, SilverStore

DEFAULT_VIEW = "train_events"


class SilverView:
    """A temp view over one Silver version; ``refresh`` re-binds to the newest.

    A query before any Silver table exists raises :class:`SilverNotReady`, a
    state distinct from query errors.
    """

    def __init__(self, spark: SparkSession, store: SilverStore, name: str = DEFAULT_VIEW):
        self.spark = spark
        self.store = store
        self.name = name
        self.version: int | None = None

    def refresh(self) -> int:
        """Bind the view to the current version and return its number."""
        version = self.store.current_version()
        if version is None:
            raise SilverNotReady(f"Silver table at {self.store.root} does not exist yet")
        self.store.read(version).createOrReplaceTempView(self.name)
        self.version = version
        return version

    def table(self, refresh: bool = False) -> DataFrame:
        if refresh or self.version is None:
            self.refresh()
        return self.spark.table(self.name)

    def query(self, sql: str, args: dict | None = None, refresh: bool = False) -> DataFrame:
        """Run user SQL (Spark dialect) with named ``:param`` bindings."""
        if refresh or self.version is None:
            self.refresh()
        return self.spark.sql(sql, args=args)


def bind_frame(df: DataFrame, name: str = DEFAULT_VIEW) -> str:
    """Expose an existing Silver DataFrame under ``name``."""
    df.createOrReplaceTempView(name)
    return name
