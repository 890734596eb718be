"""Documents packed into training sequences of a fixed length.

A document's ids and one end id are cut into full sequences and a rest.  The
rests are dealt at random into groups, and each group is packed by itself with
first-fit decreasing: from the longest to the shortest, each goes into the first
sequence with room.  A tournament tree over the free room finds that sequence in
a few steps.  Groups are large enough to leave hardly any padding and small
enough for one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.minhash_dedup import slices
from triplake.llm.tables import Workspace
from triplake.llm.tokens import text_encoder

SEQUENCE_TOKENS = 2_048
END_ID = 1
GROUP_PIECES = 4_096  # rests in a group, about


class FreeRoom:
    """The first bin with room for a piece, by a tournament tree of free room."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._best = [capacity] * (2 * self._leaves)
        self._capacity = capacity

    def put(self, size: int) -> tuple[int, int]:
        """Place a piece; its bin and the place in the bin."""
        best, node = self._best, 1
        while node < self._leaves:
            node *= 2
            if best[node] < size:
                node += 1
        offset = self._capacity - best[node]
        best[node] -= size
        bin_ = node - self._leaves
        node //= 2
        while node:
            best[node] = max(best[2 * node], best[2 * node + 1])
            node //= 2
        return bin_, offset


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its place there; equal sizes keep their order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    room = FreeRoom(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i], offsets[i] = room.put(int(sizes[i]))
    return bins, offsets


def _cut(path: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The pieces of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            for low, texts in slices(batch["text"]):
                ids, bounds = encoder.ids(texts)
                rows, starts, sizes, sums, totals = [], [], [], [], []
                for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    own = np.append(ids[a:b], END_ID).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length]
                        rows.append(low + row)
                        starts.append(start)
                        sizes.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(own))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64()))]
                    + [pa.array(x, pa.int64()) for x in (starts, sizes, sums, totals)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return run


def _pack(length: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids_crc32")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), length)
        group = table["group"].to_numpy()
        return (
            table.drop_columns(["group"])
            .append_column("sequence_id", pa.array((group << 32) + bins))
            .append_column("offset", pa.array(offsets))
        )

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    length: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Where the ids of each document go in sequences of ``length`` ids.

    Takes doc_id and text.  Returns one row for each piece of a document: doc_id,
    start (ids of the document before the piece), length, ids_crc32 (of the
    piece's ids as little-endian 32-bit numbers), doc_tokens (ids of the document
    with its end id), sequence_id and offset (place in the sequence).  Pieces of a
    sequence follow each other without gaps.

    A null or empty text is its end id alone.  Rows that repeat a doc_id are
    separate documents.  ``tokenizer`` is a file at the same path on every machine.
    """
    work = Workspace(documents.sparkSession, "packing")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    # Written with its random number, so a task that runs again finds the same groups.
    pieces = work.keep(
        documents.select("doc_id", "text")
        .mapInArrow(_cut(tokenizer, length), fields)
        .withColumn("deal", F.rand(seed=1))
        .withColumn("row", F.monotonically_increasing_id())
    )
    rests = pieces.where(F.col("length") < length)
    groups = max(1, round(rests.count() / group_pieces))
    packed = (
        rests.withColumn("group", F.floor(F.col("deal") * groups))
        .drop("deal", "row")
        .groupBy("group")
        .applyInArrow(_pack(length), f"{fields}, sequence_id bigint, offset bigint")
    )
    # A full piece is a sequence of its own; these have negative ids.
    full = pieces.where(F.col("length") == length).select(
        *(name for name in pieces.columns if name not in ("deal", "row")),
        (-1 - F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return packed.union(full)
