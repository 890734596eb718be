"""Draw the documents that resemble a target collection most, with some chance.

Words (and pairs of neighbouring words) fall into buckets by their CRC-32.  A bucket
gains by how much more often the target has it than the documents do; a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents in proportion to their weights.

A feature's bucket is found in two ways.  Frequent words are sent to all tasks with
their CRC state, and frequent pairs with their bucket; anything else, the long tail,
takes its CRC directly.  Both give the same bucket, so what counts as frequent affects
the speed only.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace

BUCKETS = 10_000
# So many words and so many pairs at most are sent to the tasks.
FREQUENT = 50_000
# Texts are split into words in stretches of about this many bytes.
STRETCH = 1 << 20

# ASCII letters and digits and all bytes beyond ASCII belong to words.
_GAPS = bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha()))
_SPACED = bytes.maketrans(_GAPS, b" " * len(_GAPS))


def word_lists(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in order, with A-Z in lower case, a stretch at a time."""
    data = (text or "").encode("utf-8", "replace").lower().translate(_SPACED)
    low = 0
    while low < len(data):
        high = data.find(b" ", low + STRETCH)
        high = len(data) if high < 0 else high
        yield data[low:high].split()
        low = high


class Frequent(NamedTuple):
    """CRC states of frequent words and buckets of frequent pairs."""

    states: dict[bytes, int]
    pairs: dict[bytes, int]


class _Buckets(dict):
    """The bucket of each feature: as remembered, or from the state of its first word."""

    def __init__(self, frequent: Frequent, buckets: int):
        super().__init__({word: state % buckets for word, state in frequent.states.items()})
        self.update(frequent.pairs)
        self._states = frequent.states
        self._buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        first, gap, second = feature.partition(b" ")
        state = self._states.get(first)
        if state is None or not gap:
            return zlib.crc32(feature) % self._buckets
        return zlib.crc32(b" " + second, state) % self._buckets


def _features(text: str | None, longest: int) -> Iterator[list[bytes]]:
    """Words, and with ``longest`` 2 also pairs joined by a space, a stretch at a time."""
    last: list[bytes] = []
    for found in word_lists(text):
        yield found
        if longest == 2:
            chain = last + found
            yield [a + b" " + b for a, b in zip(chain, chain[1:])]
            last = chain[-1:]


def frequent_features(texts: DataFrame, longest: int, buckets: int, limit: int = FREQUENT) -> Frequent:
    """The features that all texts have most often, ``limit`` words and pairs at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                for found in _features(text.as_py(), longest):
                    seen.update(found)
            # A feature among the most frequent ones of all is common in some batch.
            least = max(2, sum(seen.values()) // max(1, limit))
            common = [(f, n) for f, n in seen.items() if n >= least]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([f.decode() for f, _ in common], pa.string()),
                    pa.array([n for _, n in common], pa.int64()),
                ],
                names=["feature", "n"],
            )

    totals = texts.mapInArrow(count, "feature string, n bigint").groupBy("feature").agg(F.sum("n").alias("n"))
    pair = F.instr("feature", " ") > 0
    kinds = []
    for kind in (~pair, pair)[:longest]:
        top = totals.where(kind).orderBy(F.desc("n"), "feature").limit(limit)
        kinds.append([row["feature"].encode() for row in top.select("feature").collect()])
    return Frequent(
        {word: zlib.crc32(word) for word in kinds[0]},
        {pair: zlib.crc32(pair) % buckets for pair in kinds[-1]} if longest == 2 else {},
    )


def bucket_totals(texts: DataFrame, frequent, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Buckets(frequent.value, buckets)
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for found in _features(text.as_py(), longest):
                    at = np.fromiter(map(places.__getitem__, found), np.int64, len(found))
                    totals += np.bincount(at, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    rows = (
        texts.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    )
    totals = np.zeros(buckets)
    for row in rows:
        totals[row["bucket"]] = row["n"]
    return totals


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds, in thousandths, from the totals of both sides."""
    buckets = len(documents)
    more = (target + 1) * (documents.sum() + buckets)
    less = (documents + 1) * (target.sum() + buckets)
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def weigh(documents: DataFrame, frequent, gain: np.ndarray, longest: int) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Buckets(frequent.value, len(gain))
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = features = total = 0
                for i, found in enumerate(_features(text.as_py(), longest)):
                    at = np.fromiter(map(places.__getitem__, found), np.int64, len(found))
                    total += int(gain[at].sum())
                    features += len(found)
                    words += len(found) if i % longest == 0 else 0
                rows.append((words, features, total // features if features else 0))
            counts = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column) for column in counts.T)],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint"
    )


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, the same for a doc_id and seed at any time."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(4294967296.0))))


def with_ranks(scored: DataFrame, drawn: Column, percent: int) -> DataFrame:
    """Rank the highest scores among rows where ``drawn`` is true: so many percent of them.

    Ranks need no sort of all rows in one place.  Scores are whole numbers within the
    range of gains and noise, some 100,000 values at most, so the rows of each are
    counted; those above a score give its first rank.
    """
    counts = scored.where(drawn).groupBy("score").agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    places = counts.select(
        F.col("score").alias("of"),
        above.alias("above"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("size"),
    )
    joined = scored.join(F.broadcast(places), F.col("score") == F.col("of"), "left")
    candidate = F.coalesce(drawn & (F.col("above") < F.col("size")), F.lit(False))
    order = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    rank = F.col("above") + F.row_number().over(order)
    kept = joined.where(candidate).withColumn("rank", rank)
    rank = F.when(F.col("rank") <= F.col("size"), F.col("rank"))
    rest = joined.where(~candidate).withColumn("rank", F.lit(None).cast("long"))
    return kept.withColumn("rank", rank).unionByName(rest).drop("of", "above", "size")


def resample(
    documents: DataFrame,
    target: DataFrame,
    longest: int = 1,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    buckets: int = BUCKETS,
    frequent: int = FREQUENT,
) -> DataFrame:
    """Draw ``percent`` percent of the documents, those like ``target`` more often.

    Takes documents (doc_id, text) and target (text); ``longest`` is 1 for words or 2
    for words and pairs.  Returns one row for each document: doc_id, n_words,
    n_features, weight, score and rank, which is null if the document wasn't drawn.
    Documents with fewer than ``least_words`` words never are.  A null text is empty and
    weighs 0; a repeated doc_id is drawn by its own text, with the same noise; a null
    doc_id comes last among equal scores.  Other columns are ignored.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2")
    spark = documents.sparkSession
    known = spark.sparkContext.broadcast(
        frequent_features(documents.select("text"), longest, buckets, frequent)
    )
    gain = gains(
        *(bucket_totals(texts.select("text"), known, longest, buckets) for texts in (documents, target))
    )
    weighed = weigh(documents, known, gain, longest)
    scored = weighed.withColumn("score", (F.col("weight") + noise(seed)).cast("long"))
    work = Workspace(spark, "importance-resampling")
    ranked = with_ranks(work.keep(scored), F.col("n_words") >= least_words, percent)
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", F.col("rank").cast("long"))


def drawn_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """The documents that :func:`resample` drew, with all their columns."""
    return documents.join(ranked.where("rank is not null"), "doc_id", "left_semi")
