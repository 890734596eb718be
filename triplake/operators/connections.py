"""Planned connections between trains, and how many of them were missed.

A connection pairs an arrival with a departure from the same station some minutes
later.  A hub has far too many pairs to list, so they are counted: departures are dealt
by station and time, each arrival goes to the one or two stretches of time that it can
reach, and the departures it meets there follow from positions in sorted order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.numeric import pct_round2

MINUTE = 60_000_000
COUNTS = ["connections", "judged", "missed"]
PART_ROWS = 50_000


class EarlierCounter:
    """Counts the values below a limit among values[low:high], for many ranges at once.

    Blocks of 1, 2, 4, ... values are kept sorted.  A range that starts at 0 is made of
    at most one block of each size, so it takes one binary search for each size.
    """

    def __init__(self, values: np.ndarray):
        self._sorted = np.sort(values)
        ranks = np.searchsorted(self._sorted, values)
        place = np.arange(len(values))
        self._step = len(values) + 1
        # Within a level, blocks follow each other and each is in order of rank.
        self._levels = [
            np.sort((place >> level) * self._step + ranks)
            for level in range(max(1, len(values)).bit_length())
        ]

    def _up_to(self, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        found = np.zeros(len(high), np.int64)
        for level, blocks in enumerate(self._levels):
            block = (high >> level) - 1
            used = np.flatnonzero(high >> level & 1)
            key = block[used] * self._step + limit[used]
            found[used] += np.searchsorted(blocks, key) - (block[used] << level)
        return found

    def count(self, low: np.ndarray, high: np.ndarray, limits: np.ndarray) -> np.ndarray:
        limit = np.searchsorted(self._sorted, limits)
        return self._up_to(high, limit) - self._up_to(low, limit)


def _codes(*columns: np.ndarray) -> np.ndarray:
    """A number for each distinct row of some whole-number columns, from 0."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        values, place = np.unique(column, return_inverse=True)
        codes = np.unique(codes * len(values) + place, return_inverse=True)[1]
    return codes


def _met(rows: dict[str, np.ndarray], group: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """Connections, judged and missed ones of each row with departures of its group."""
    met = np.zeros((len(COUNTS), len(group)), np.int64)
    # Planned times count from the first one, so that group and time fit one number.
    time = rows["planned"] - rows["planned"].min()
    key = group * (time.max() + longest + 1) + time
    for counts, used in ((met[:1], np.full(len(group), True)), (met[1:], rows["known"])):
        leaving = np.flatnonzero(used & rows["leaves"])
        leaving = leaving[np.argsort(key[leaving])]
        coming = np.flatnonzero(used & ~rows["leaves"])
        low = np.searchsorted(key[leaving], key[coming] + shortest, "left")
        high = np.searchsorted(key[leaving], key[coming] + longest, "right")
        counts[0, coming] = high - low
        if len(counts) > 1:
            before = EarlierCounter(rows["actual"][leaving])
            counts[1, coming] = before.count(low, high, rows["actual"][coming])
    return met


def _count_stretches(shortest: int, longest: int):
    """A function that counts the connections of several stations and stretches of time."""

    def count(data: pa.Table) -> pa.Table:
        rows = {
            "leaves": data["leaves"].to_numpy(),
            "planned": data["planned"].to_numpy(),
            "known": data["actual"].is_valid().to_numpy(),
            "actual": data["actual"].fill_null(0).to_numpy(),
        }
        station, trip = (data[c].combine_chunks().dictionary_encode() for c in ("station_id", "trip_id"))
        place = station.indices.to_numpy()
        together = _codes(place, data["stretch"].to_numpy())
        # A train makes no connection with itself.
        itself = _codes(together, trip.indices.to_numpy())
        met = _met(rows, together, shortest, longest) - _met(rows, itself, shortest, longest)
        # A station's rows lie next to each other here, so that they add up as whole numbers.
        order = np.argsort(place, kind="stable")
        starts = np.searchsorted(place[order], np.arange(len(station.dictionary)))
        totals = np.add.reduceat(met[:, order], starts, axis=1)
        return pa.table([station.dictionary, *map(pa.array, totals)], names=["station_id", *COUNTS])

    return count


def _ends(silver: DataFrame, leaves: bool) -> DataFrame:
    """Departures, or arrivals, with their planned and actual time in microseconds."""
    station, event = ("origin", "departure") if leaves else ("destination", "arrival")
    return silver.select(
        "trip_id",
        F.col(f"{station}_station_id").alias("station_id"),
        F.lit(leaves).alias("leaves"),
        F.unix_micros(f"scheduled_{event}").alias("planned"),
        F.unix_micros(f"actual_{event}").alias("actual"),
    ).where("trip_id is not null and station_id is not null and planned is not null")


def missed_connections(silver: DataFrame, min_transfer: int = 5, max_transfer: int = 30) -> DataFrame:
    """Per station: planned connections, those with both times known, and those missed.

    A connection leaves ``min_transfer`` to ``max_transfer`` minutes after the planned
    arrival, with another train.  It is missed if the second train left before the first
    one came.  Rows without trip, station or planned time make none.
    """
    if not 0 <= min_transfer <= max_transfer:
        raise ValueError("transfer times must be positive and in order")
    shortest, longest = min_transfer * MINUTE, max_transfer * MINUTE
    length = max(longest - shortest, 10 * MINUTE)

    def stretch(time: Column) -> Column:
        return F.floor(time / length)

    planned = F.col("planned")
    reached = F.sequence(stretch(planned + shortest), stretch(planned + longest))
    dealt = (
        _ends(silver, leaves=True)
        .withColumn("stretch", stretch(planned))
        .unionByName(_ends(silver, leaves=False).withColumn("stretch", F.explode(reached)))
    )
    # Few stretches hold many rows, so each call of the function takes several.
    parts = silver.count() // PART_ROWS + 1
    part = F.pmod(F.xxhash64("station_id", "stretch"), F.lit(parts))
    counted = dealt.groupBy(part.alias("part")).applyInArrow(
        _count_stretches(shortest, longest),
        "station_id string, connections bigint, judged bigint, missed bigint",
    )
    totals = counted.groupBy("station_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return totals.where("connections > 0").withColumn(
        "missed_pct", pct_round2(F.col("missed"), F.col("judged"))
    )
