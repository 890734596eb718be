"""The lakehouse layers on any Hadoop URI: Bronze, dead-letter stores, Silver.

* Bronze: JSON lines (or Parquet) under ``load=L/ingest_date=D``, always read
  with the declared event schema (never inferred).
* Contract dead-letter store: JSON envelopes under
  ``load=L/ingest_date=D/reason=R``.
* Batch runs and micro-batches add to both in the same way: each has a load id
  of its own, and running it again replaces what it stored before.
* Temporal dead-letter store and quarantine: JSON lines, one folder per load
  (or micro-batch), overwritten by a rerun of that load so nothing is
  appended twice.
* Silver: a versioned current-state table.  A commit writes a complete
  new version folder (Parquet, partitioned by ``trip_date``, files sorted by
  ``trip_id`` so point lookups skip row groups) or, for a small load, only its
  updates, which readers merge; the newest version with a
  ``_SUCCESS`` marker is current.  A reader bound to a version never sees a
  half-written one, and a trip that moves date exists only in its new
  partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake import schema
from triplake.functions.timeparse import instant_to_text
from triplake.operators.state import FROM_UPDATE, upsert_newest
from triplake.sources import fs


@dataclass(frozen=True)
class LakePaths:
    """One set of locations shared by every stage."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/train_events"

    @property
    def schema_dlq(self) -> str:
        return f"{self.root}/dlq/schema_rejected"

    @property
    def temporal_dlq(self) -> str:
        return f"{self.root}/dlq/temporal_rejected"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/dlq/bronze_quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/train_trips"

    @property
    def status_history(self) -> str:
        return f"{self.root}/silver/trip_status_history"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


# Key under which the gate stored an event.  Readers of Bronze don't see it.
RECORD_KEY = "record_key"


def _load_path(path: str, load_id: str | None) -> str:
    return f"{path}/load={load_id or uuid.uuid4().hex}"


# --------------------------------------------------------------------------
# Bronze
# --------------------------------------------------------------------------


def instant_to_iso(ts) -> F.Column:
    """An instant as ISO 8601 UTC text with a Z offset (fraction kept)."""
    return F.when(ts.isNotNull(), F.concat(F.replace(instant_to_text(ts), F.lit(" "), F.lit("T")), F.lit("Z")))


def to_bronze_rows(events: DataFrame) -> DataFrame:
    """Events (times as instants or text) in the stored Bronze layout, with their key if any."""
    cols = [F.col(c) for c in events.columns if c == RECORD_KEY]
    for f in schema.BRONZE_SCHEMA:
        c = F.col(f.name)
        if f.name in schema.TIME_FIELDS and isinstance(events.schema[f.name].dataType, T.TimestampType):
            c = instant_to_iso(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return events.select(*cols)


def append_bronze(
    events: DataFrame, path: str, fmt: str = "json", load_id: str | None = None
) -> None:
    """Add events to Bronze, partitioned by ingest_date.

    Events stored earlier under the same ``load_id`` are replaced; without one
    they are always added.
    """
    (
        to_bronze_rows(events)
        .write.mode("overwrite")
        .partitionBy("ingest_date")
        .format(fmt)
        .save(_load_path(path, load_id))
    )


def read_bronze(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Bronze with the declared schema; an absent location reads as empty."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema.BRONZE_SCHEMA)
    df = spark.read.schema(schema.BRONZE_SCHEMA).format(fmt).load(path)
    return df.select(*[f.name for f in schema.BRONZE_SCHEMA])


def read_bronze_documents(spark: SparkSession, path: str) -> DataFrame:
    """Bronze stored as one JSON document per file (``ingest_date=D/trip_id=T/*.json``).

    Files are found recursively, so the ``trip_id=`` folder names (which
    hold an altered id) never replace the stored ``trip_id``; the ingest day
    is taken from each file's path.  A file that is not valid JSON reads as
    a row of nulls, which the load's quarantine sets aside.
    """
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema.BRONZE_SCHEMA)
    df = (
        spark.read.schema(schema.BRONZE_EVENT_SCHEMA)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    day = F.regexp_extract(F.col("_metadata.file_path"), r"ingest_date=(\d{4}-\d{2}-\d{2})", 1)
    return df.select(*schema.EVENT_FIELDS, F.nullif(day, F.lit("")).cast("date").alias("ingest_date"))


# --------------------------------------------------------------------------
# Dead-letter stores
# --------------------------------------------------------------------------


# A folder name can't hold an empty reason, so the rows hold it as well.
_EMPTY_REASON = "stored_reason"


def append_dlq(envelopes: DataFrame, path: str, load_id: str | None = None) -> None:
    """Add contract envelopes partitioned by ingest_date and reason.

    Envelopes stored earlier under the same ``load_id`` are replaced; without
    one they are always added.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.DLQ_SCHEMA]
    empty = F.when(F.col("reason") == "", F.lit("")).alias(_EMPTY_REASON)
    envelopes.select(*cols, empty).write.mode("overwrite").partitionBy(
        "ingest_date", "reason"
    ).json(_load_path(path, load_id))


def read_dlq(spark: SparkSession, path: str) -> DataFrame:
    """Contract envelopes with the declared schema; absent reads as empty."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema.DLQ_SCHEMA)
    stored = T.StructType([*schema.DLQ_SCHEMA, T.StructField(_EMPTY_REASON, T.StringType())])
    df = spark.read.schema(stored).json(path)
    return df.withColumn("reason", F.coalesce("reason", _EMPTY_REASON)).select(
        *[f.name for f in schema.DLQ_SCHEMA]
    )


def find_record(spark: SparkSession, paths: LakePaths, key: str) -> DataFrame:
    """The event or envelope stored under a key from a receipt; only its day is read.

    An event keeps its key as ``record_key`` and an envelope as ``dlq_key``.
    """
    folder, day, _ = key.split("/", 2)
    if folder == "train_events":
        stored = T.StructType([T.StructField(RECORD_KEY, T.StringType()), *schema.BRONZE_SCHEMA])
        rows, column = spark.read.schema(stored).json(paths.bronze), RECORD_KEY
    else:
        rows, column = read_dlq(spark, paths.schema_dlq), "dlq_key"
    on_day = F.col("ingest_date") == F.lit(day.removeprefix("ingest_date=")).cast("date")
    return rows.where(on_day & (F.col(column) == key))


def write_rows_json(rows: DataFrame, path: str) -> None:
    """Write rows as JSON lines, replacing what an earlier run left at ``path``."""
    rows.write.mode("overwrite").json(path)


def read_temporal_rejects(spark: SparkSession, path: str) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema.TEMPORAL_REJECT_SCHEMA)
    return spark.read.schema(schema.TEMPORAL_REJECT_SCHEMA).option("recursiveFileLookup", "true").json(path)


# --------------------------------------------------------------------------
# Silver
# --------------------------------------------------------------------------


class SilverNotReady(RuntimeError):
    """The Silver table does not exist (yet)."""


MAX_FILE_ROWS = 5_000_000


class SilverStore:
    """A versioned current-state table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def _updates_path(self, version: int) -> str:
        return f"{self.root}/u{version:08d}"

    def _committed(self, kind: str) -> list[int]:
        out = []
        for name in fs.list_children(self.spark, self.root):
            if name.startswith(kind) and name[1:].isdigit():
                if fs.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(int(name[1:]))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return sorted({*self._committed("v"), *self._committed("u")})

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def create_if_missing(self) -> int:
        """Commit an empty version 0 (the 20-column schema) when there is none."""
        current = self.current_version()
        if current is not None:
            return current
        empty = self.spark.createDataFrame([], schema.SILVER_SCHEMA)
        self.write_version(empty, 0)
        return 0

    def write_version(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as version ``version`` (replacing a failed attempt)."""
        path = self._version_path(version)
        origin = [FROM_UPDATE] if FROM_UPDATE in df.columns else []
        # Rows of a date go to few tasks; adaptive execution splits a large date.
        (
            df.select(*schema.SILVER_COLUMNS, *origin)
            .hint("rebalance", "trip_date")
            .sortWithinPartitions("trip_date", "trip_id")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", MAX_FILE_ROWS)
            .partitionBy("trip_date")
            .parquet(path)
        )
        return path

    def write_updates(self, updates: DataFrame, version: int) -> None:
        """Write ``version`` as the one before with ``updates`` merged in, newest row first.

        Only the updates are written, so a small load into a large table stays small.
        """
        updates.select(*schema.SILVER_COLUMNS).write.mode("overwrite").parquet(self._updates_path(version))

    def merge_is_due(self, version: int) -> bool:
        """Whether the updates that readers of ``version`` merge outweigh the table below them."""
        whole, updates = self._parts(version)
        size = sum(fs.size(self.spark, self._updates_path(v)) for v in updates)
        return size > fs.size(self.spark, self._version_path(whole))

    def _parts(self, version: int) -> tuple[int, list[int]]:
        """The last complete version up to ``version`` and those of updates after it."""
        whole = max((v for v in self._committed("v") if v <= version), default=version)
        return whole, [v for v in self._committed("u") if whole < v <= version]

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        current = self.current_version()
        version = 0 if current is None else current + 1
        self.write_version(df, version)
        return version

    def read(self, version: int | None = None, origin: bool = False) -> DataFrame:
        """A committed version (default: the current one).

        With ``origin`` its rows carry the stored ``from_update``, as merges
        need it (null where a version was written without it).
        """
        if version is None:
            version = self.current_version()
        if version is None:
            raise SilverNotReady(f"no Silver table at {self.root}")
        extra = [T.StructField(FROM_UPDATE, T.BooleanType())] if origin else []
        stored = T.StructType([*schema.SILVER_SCHEMA, *extra])
        whole, updates = self._parts(version)
        if not updates:
            df = self.spark.read.schema(stored).parquet(self._version_path(whole))
            return df.select(*[f.name for f in stored])
        changes = self.spark.read.schema(schema.SILVER_SCHEMA).parquet(*map(self._updates_path, updates))
        merged = upsert_newest(self.read(whole, origin=True), changes)
        return merged.select(*[f.name for f in stored])
