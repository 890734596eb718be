"""Benchmark passages in training documents, found by winnowing.

A fingerprint is the smallest hash of the five-word runs in a window of six
neighbouring runs.  Such a window spans ten words, so whenever a document holds
ten consecutive words of a benchmark item, both have a fingerprint in common.
The hit is then extended: the ten-word runs around it are compared with those of
the items, so every shared one is found and nothing else counts.

The benchmark is read in blocks of a bounded number of words, each sent to the
tasks once; documents are read where they lie and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm import words
from triplake.llm.minhash_dedup import slices

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Characters of benchmark text that the tasks are sent at a time.
BLOCK_CHARS = 32_000_000


class Index(NamedTuple):
    """Windows of some benchmark items."""

    marks: np.ndarray  # sorted fingerprints of windows of full length
    windows: dict[int, np.ndarray]  # by length in words: sorted hashes
    owners: dict[int, list[set[str]]]  # the items with each of these windows


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest five-word run in each window of a text's words."""
    grams = words.runs(hashes, GRAM_WORDS)
    span = WINDOW_WORDS - GRAM_WORDS + 1
    if len(grams) < span:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1)
    return np.unique(least + np.arange(len(least)))


def build_index(items: list[tuple[str, str]]) -> Index:
    """The index of (item_id, text) pairs; an item below ten words is one window."""
    data, starts = words.text_bytes(pa.array([text for _, text in items], pa.large_string()))
    hashes, bounds = words.hash_words(data, starts, words.ALPHANUMERIC)
    marks: set[int] = set()
    found: dict[int, dict[int, set[str]]] = {}
    for (item, _), a, b in zip(items, bounds[:-1], bounds[1:], strict=True):
        if a == b:
            continue
        own = hashes[a:b]
        length = min(WINDOW_WORDS, len(own))
        marks.update(words.runs(own, GRAM_WORDS)[fingerprints(own)].tolist())
        for window in words.runs(own, length).tolist():
            found.setdefault(length, {}).setdefault(window, set()).add(item)
    keys = {n: sorted(owners) for n, owners in found.items()}
    return Index(
        np.array(sorted(marks), np.uint64),
        {n: np.array(k, np.uint64) for n, k in keys.items()},
        {n: [found[n][w] for w in k] for n, k in keys.items()},
    )


def _positions(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Where each value stands among the keys, or -1."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == values, at, -1)


def match(hashes: np.ndarray, index: Index) -> tuple[np.ndarray, set[str]]:
    """Which words of a text lie in an item's window, and the items with one."""
    edges = np.zeros(len(hashes) + 1, np.int64)
    items: set[str] = set()
    for length, keys in index.windows.items():
        if len(hashes) < length:
            continue
        if length == WINDOW_WORDS:
            marks = fingerprints(hashes)
            grams = words.runs(hashes, GRAM_WORDS)[marks]
            marks = marks[_positions(grams, index.marks) >= 0]
            reach = np.arange(GRAM_WORDS - WINDOW_WORDS, 1)
            begin = np.unique(marks[:, None] + reach)
            begin = begin[(begin >= 0) & (begin <= len(hashes) - length)]
            around = np.zeros(len(begin), np.uint64) + np.uint64(length)
            for i in range(length):
                around = around * np.uint64(words.BASE) + hashes[begin + i]
            around = words.mix(around)
        else:
            around = words.runs(hashes, length)
            begin = np.arange(len(around))
        at = _positions(around, keys)
        begin, at = begin[at >= 0], at[at >= 0]
        np.add.at(edges, begin, 1)
        np.add.at(edges, begin + length, -1)
        for window in np.unique(at).tolist():
            items |= index.owners[length][window]
    return np.cumsum(edges[:-1]) > 0, items


def _scan(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fills in the hits of each text, beside those of earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for low, texts in slices(batch["text"]):
                part = batch.slice(low, len(texts))
                data, starts = words.text_bytes(texts)
                hashes, bounds = words.hash_words(data, starts, words.ALPHANUMERIC)
                spans, items = [], []
                for a, b, old_spans, old_items in zip(
                    bounds[:-1], bounds[1:], part["hit_spans"], part["hit_items"], strict=True
                ):
                    hit, found = match(hashes[a:b], index)
                    for begin, end in np.reshape(old_spans.as_py(), (-1, 2)).astype(int):
                        hit[begin:end] = True
                    spans.append(np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))))
                    items.append(sorted(found.union(old_items.as_py())))
                filled = {
                    "n_words": pa.array(np.diff(bounds), pa.int64()),
                    "hit_spans": pa.array(spans, pa.list_(pa.int64())),
                    "hit_items": pa.array(items, pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays(
                    [filled.get(name, part[name]) for name in part.schema.names],
                    names=part.schema.names,
                )

    return run


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items a bounded amount of text at a time."""
    block: list[tuple[str, str]] = []
    size = 0
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    for item, text in texts.where("text is not null and item_id is not null").toLocalIterator():
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def find_passages(
    documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """The columns of ``documents`` with the benchmark passages in each text.

    Adds n_words; hit_spans, the begin and end of each stretch of words that lies
    in windows of items, one after the other; and hit_items, the ids of these
    items as sorted strings.  They take the place of columns with these names.

    Words are runs of letters, digits and characters beyond ASCII, A-Z taken as
    a-z.  A window is ten consecutive words of an item, or the whole item if it
    has fewer; items without words or id have none.  Null texts have no words.
    A benchmark over ``block_chars`` is searched for block by block.
    """
    context = documents.sparkSession.sparkContext
    found = documents.withColumns(
        {
            "n_words": F.lit(0).cast("long"),
            "hit_spans": F.array().cast("array<bigint>"),
            "hit_items": F.array().cast("array<string>"),
        }
    )
    for block in _blocks(benchmark, block_chars):
        index = context.broadcast(build_index(block))
        found = found.mapInArrow(_scan(index), found.schema)
    return found


def hit_words() -> Column:
    """How many words of a row of :func:`find_passages` lie in passages."""
    return F.aggregate(
        F.transform("hit_spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in benchmark passages.

    Takes doc_id and text.  Returns one row for each row: doc_id, n_words, n_hit
    (words in passages), n_items, items_sha256 (of the item ids, sorted as strings
    and joined by commas) and contaminated.
    """
    found = find_passages(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"),
    )
