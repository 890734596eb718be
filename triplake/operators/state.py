"""Current-state maintenance: latest update per trip and keyed upserts.

``latest_per_trip`` is a ``row_number() == 1`` window, which Catalyst plans as
a partial WindowGroupLimit before the exchange and a final one after it: each
map task keeps only its best row per trip, so even a trip holding a third of
all updates ships one row per map task through the shuffle.

The upserts are DataFrame functions (no MERGE support is needed from the
storage layer); the caller writes the result as a new table version.  Their
rows carry ``from_update``, which says whether an update brought the row or it
was in Silver from the start.  Stored with each version, it keeps the result of
many small merges equal to that of one large merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake import schema


# Last tie-break among rows equal on every ordering key: the remaining
# columns in Silver order, ascending, nulls last.  It is only consulted
# among ties, and it makes the chosen row fully determined.
_TIE_COLUMNS = [
    c for c in schema.SILVER_COLUMNS if c not in ("event_timestamp", "event_id", "processed_at")
]


FROM_UPDATE = "from_update"


def _with_origin(silver: DataFrame) -> DataFrame:
    """Silver columns and ``from_update``, false where it isn't known."""
    known = F.col(FROM_UPDATE) if FROM_UPDATE in silver.columns else F.lit(None).cast("boolean")
    return silver.select(
        *schema.SILVER_COLUMNS, F.coalesce(known, F.lit(False)).alias(FROM_UPDATE)
    )


def _tie_break() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in _TIE_COLUMNS]


def latest_per_trip(rows: DataFrame) -> DataFrame:
    """One whole row per trip_id: greatest event_timestamp, then event_id.

    Nulls sort lowest in both keys; remaining ties go to the row that is
    smallest on the other columns in Silver order.  Older rows never fill the winner's nulls.
    Rows with a null trip_id are not trips and are dropped.
    """
    w = Window.partitionBy("trip_id").orderBy(
        F.col("event_timestamp").desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        *_tie_break(),
    )
    return (
        rows.filter(F.col("trip_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def upsert_replace(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge by trip_id overwriting matched target rows, with no recency test.

    Matched target rows take all source columns (nulls included), one output
    row per target row; unmatched target rows and null keys are kept; source
    rows without a match are inserted.  ``source`` must hold one row per trip.
    Null-key target rows bypass the join so they cannot pile up in one task.
    """
    cols = [*schema.SILVER_COLUMNS, FROM_UPDATE]
    t = _with_origin(target)
    s = source.select(*schema.SILVER_COLUMNS).withColumn(FROM_UPDATE, F.lit(True))
    null_keys = t.filter(F.col("trip_id").isNull())
    keyed = t.filter(F.col("trip_id").isNotNull()).alias("t")
    src = s.withColumn("_src", F.lit(True)).alias("s")
    joined = keyed.join(src, F.col("t.trip_id") == F.col("s.trip_id"), "full_outer")
    from_source = F.col("s._src").isNotNull()
    merged = joined.select(
        *[F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols]
    )
    return merged.unionByName(null_keys)


def upsert_newest(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge by trip_id keeping, per trip, the newest of its target and source rows.

    Order: event_timestamp; on a tie an update before a row that was in Silver
    from the start; among the latter processed_at; then event_id; nulls lowest.
    When an update was loaded never decides, so the result of several merges
    doesn't depend on how the updates were split among them.  Only of updates that are
    equal in all else does the one loaded first stay, with its load time.
    Repeated target trip ids collapse to one row; null-key target rows are
    kept unchanged.  ``source`` may hold several rows per trip (e.g. every
    valid update of a load, all stamped with one load time): the same window
    then also picks the latest update, as ``latest_per_trip`` would.
    """
    t = _with_origin(target)
    null_keys = t.filter(F.col("trip_id").isNull())
    updates = source.select(*schema.SILVER_COLUMNS).withColumn(FROM_UPDATE, F.lit(True))
    both = t.unionByName(updates).filter(F.col("trip_id").isNotNull())
    w = Window.partitionBy("trip_id").orderBy(
        F.col("event_timestamp").desc_nulls_last(),
        F.col(FROM_UPDATE).desc(),
        F.when(~F.col(FROM_UPDATE), F.col("processed_at")).desc_nulls_last(),
        F.col("event_id").desc_nulls_last(),
        *_tie_break(),
        F.col("processed_at").asc_nulls_last(),
    )
    newest = both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return newest.unionByName(null_keys)
