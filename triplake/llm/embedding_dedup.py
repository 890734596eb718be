"""Near-duplicate vectors, every pair within the link angle compared.

A k-means model on the unit sphere, fitted on a bounded sample, splits the
vectors into cells.  Each vector lives in its nearest cell and is a guest in
every earlier cell whose border lies within the link angle, so each linked pair
meets exactly once, in the earlier one of its two cells.  Cells that are farther
away are skipped without loss; where the data has no clusters, few are, and the
work grows with the square of the distinct vectors.

Within a cell, blocks of rows are multiplied in double precision.  A block
product reports for each row how many others it is linked with and one member of
its linked group; pairs are never written out.

Equal vectors are one row with a count, so a vector that fills a third of the
table costs as much as any other.  A cell of any size is split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace, connected

# The model is fitted on at most this many vectors and has at most MAX_CELLS
# cells, which bounds what the tasks are sent; all vectors are then assigned.
SAMPLE_ROWS = 20_000
MAX_CELLS = 2_048
# A block has at most this many rows, and fewer where vectors are long.
BLOCK_ROWS = 8_192
BLOCK_NUMBERS = 4 << 20
STEP_ROWS = 512  # of a block, multiplied at a time


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay finite
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _rows(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A list column without nulls as doubles, shorter lists filled with zeros."""
    column = column.cast(pa.large_list(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    width = width or int(sizes.max(initial=0))
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def fit_cells(sample: np.ndarray, cells: int, turns: int = 8) -> np.ndarray:
    """Unit centres of spherical k-means on unit vectors."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(turns):
        nearest = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        filled, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(sample[order], first, axis=0)
        lengths = np.sqrt((sums * sums).sum(axis=1))
        filled, sums = filled[lengths > 0], sums[lengths > 0]
        centres[filled] = _unit(sums)
    return centres


def _assign(
    centres: np.ndarray, at_least: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The own cell of each vector, and all cells where it meets others.

    The way from a vector to one in another cell crosses the plane between the
    two centres.  So they are only linked if that plane is within the link angle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = math.sqrt(1 - at_least**2) if 0 < at_least < 1 else float(at_least <= 0)
        apart = np.sqrt(np.maximum(2 - 2 * (centres @ centres.T), 0))
        for whole in batches:
            for low in range(0, whole.num_rows, 2048):
                batch = whole.slice(low, 2048)
                near = _unit(_rows(batch["vector"], centres.shape[1])) @ centres.T
                home = near.argmax(axis=1)
                beyond = near.max(axis=1, keepdims=True) - near
                # The small number covers what rounding may add.
                meets = beyond <= reach * apart[home] + 1e-7
                meets &= np.arange(len(centres)) <= home[:, None]
                cells = np.nonzero(meets)[1].astype(np.int32)
                bounds = np.append(0, np.cumsum(meets.sum(axis=1))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(home.astype(np.int32)),
                        pa.ListArray.from_arrays(bounds, cells),
                        batch["class"],
                        batch["copies"],
                        batch["vector"],
                    ],
                    names=["home", "cells", "class", "copies", "vector"],
                )

    return run


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column the first row of its linked group, or -1."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        if rows[first] >= 0:
            continue
        rows[first] = first
        new = np.array([first])
        while len(new):
            reached = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
            rows[new] = first
    return rows, columns


def _multiply(width: int, at_least: float) -> Callable[[pa.Table], pa.Table]:
    """Links among the rows of one block, or between those of two."""

    def run(table: pa.Table) -> pa.Table:
        one, other = table["block_a"][0].as_py(), table["block_b"][0].as_py()
        block = table["block"].to_numpy()
        unit = _unit(_rows(table["vector"].combine_chunks(), width))
        copies = table["copies"].to_numpy().astype(np.float64)
        upper, lower = np.flatnonzero(block == one), np.flatnonzero(block == other)
        linked = np.empty((len(upper), len(lower)), bool)
        across = unit[lower].T
        for low in range(0, len(upper), STEP_ROWS):
            part = slice(low, low + STEP_ROWS)
            np.greater_equal(unit[upper[part]] @ across, at_least, out=linked[part])
        if one == other:
            np.fill_diagonal(linked, False)
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(rows, columns)]
        upper, lower = upper[rows], lower[columns]
        links, links_across = np.zeros(len(upper)), np.zeros(len(lower))
        for low in range(0, len(upper), STEP_ROWS):
            part = slice(low, low + STEP_ROWS)
            numbers = linked[part].astype(np.float64)
            links[part] = numbers @ copies[lower]
            links_across += copies[upper[part]] @ numbers
        if one == other:
            # Rows and columns are the same vectors; each belongs to its own group.
            np.fill_diagonal(linked, True)
            links_across[:] = 0
        label, label_across = _groups(linked)
        classes = table["class"].combine_chunks()
        return pa.table(
            {
                "a": classes.take(pa.array(np.concatenate([upper, lower]))),
                "b": classes.take(pa.array(upper[np.concatenate([label, label_across])])),
                "links": pa.array(np.concatenate([links, links_across]).astype(np.int64)),
            }
        )

    return run


def near_duplicate_vectors(
    vectors: DataFrame, at_least: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The links and the group of every vector.

    Takes vec_id and embedding (an array of numbers); other columns are ignored.
    Returns one row for each row: vec_id, n_links (other rows within the cosine
    ``at_least``), component_id (smallest vec_id of the group) and
    kept (whether that is the row's own).

    A vector that is null, empty or all zeros, or that holds a null, NaN or
    infinite number, is linked with nothing.  Shorter vectors count as filled up
    with zeros.  A null vec_id takes part in a group and never names it.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "vectors")
    numbers = F.col("vector")
    sound = F.coalesce(
        F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists(numbers, lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", F.col("embedding").alias("vector")).withColumn("sound", sound)
    element_type = rows.schema["vector"].dataType.elementType
    # Zero may have a sign; adding 0.0 drops it.
    same = F.transform(numbers, lambda x: x + F.lit(0).cast(element_type))
    rows = rows.withColumn(
        "class", F.when(F.col("sound"), F.unhex(F.sha2(F.to_json(F.struct(same.alias("v"))), 256)))
    )
    named = work.keep(rows.select("vec_id", "class"))
    classes = work.keep(
        rows.where("sound")
        .groupBy("class")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
            F.first("vector").alias("vector"),
        )
    )
    size = classes.agg(
        F.count("*").alias("n"), F.max(F.size("vector")).alias("width")
    ).first()
    if not size["n"]:
        return named.select(
            "vec_id",
            F.lit(0).cast("long").alias("n_links"),
            F.col("vec_id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    sample = classes.orderBy("class").limit(SAMPLE_ROWS).select("vector").toArrow()
    block_rows = max(1, min(block_rows, BLOCK_NUMBERS // size["width"]))
    cells = min(MAX_CELLS, math.ceil(size["n"] / block_rows))
    centres = fit_cells(_unit(_rows(sample["vector"].combine_chunks(), size["width"])), cells)

    element = classes.schema["vector"].dataType.simpleString()
    fields = f"home int, cells array<int>, class binary, copies bigint, vector {element}"
    assigned = work.keep(
        classes.select("class", "copies", "vector").mapInArrow(_assign(centres, at_least), fields)
    )

    def blocks(lives: Column) -> Column:
        return F.ceil(F.count_if(lives) / block_rows).cast("int")

    # One row for each cell, of which there are MAX_CELLS at most.  The blocks of
    # those who live there come first, then those of its guests.
    lives = F.col("home") == F.col("cell")
    counts = work.keep(
        assigned.select("home", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(blocks(lives).alias("own"), blocks(~lives).alias("guests"))
    )
    # The rows of two blocks meet in the one task for this pair of blocks; guests
    # meet only those who live in the cell.
    spread = F.xxhash64("class")
    last = F.when(lives, F.col("own") + F.col("guests")).otherwise(F.col("own")) - 1
    paired = (
        assigned.withColumn("cell", F.explode("cells"))
        .join(F.broadcast(counts), "cell")
        .withColumn(
            "block",
            F.when(lives, F.pmod(spread, "own"))
            .otherwise(F.col("own") + F.pmod(spread, "guests"))
            .cast("int"),
        )
        .withColumn("with", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
        .select(
            "cell",
            F.least("block", "with").alias("block_a"),
            F.greatest("block", "with").alias("block_b"),
            "block",
            "class",
            "copies",
            "vector",
        )
    )
    met = work.keep(
        paired.groupBy("cell", "block_a", "block_b").applyInArrow(
            _multiply(size["width"], at_least), "a binary, b binary, links bigint"
        )
    )
    links = met.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected(work, met.select("a", "b"))
    grouped = work.keep(
        classes.join(roots, F.col("class") == F.col("node"), "left")
        .join(links, "class", "left")
        .select(
            "class",
            F.coalesce("root", "class").alias("root"),
            "least_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    names = work.keep(grouped.groupBy("root").agg(F.min("least_id").alias("component")))
    found = work.keep(grouped.join(names, "root").select("class", "n_links", "component"))
    own = F.coalesce("component", "vec_id")
    return named.join(found, "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        own.alias("component_id"),
        F.coalesce(F.col("vec_id") == own, own.isNull()).alias("kept"),
    )

