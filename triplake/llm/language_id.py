"""The language of documents by Bloom filters that answer for all languages at once.

For every language, the character trigrams that are typical of it go into a Bloom
filter.  The filters are stored side by side: each slot of one table has a bit for
every language.  Looking up a trigram takes the bitwise AND of a few slots and
gives all languages that have it.  The bits of a text's trigrams are counted for
each language, the false positives expected from how full its filter is are taken
off, and the highest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm import words
from triplake.llm.minhash_dedup import slices

# The filters are fitted on about this many texts of each language at most, and
# hold at most so many of its trigrams, which bounds what the tasks are sent.
SAMPLE_ROWS = 4_000
LANGUAGE_GRAMS = 20_000
SLOTS = 1 << 20
LOOKUPS = 3
# A trigram is typical of a language if its rate there is at least this share of
# the highest rate in any language.
TYPICAL = 0.3
UNKNOWN = "und"
WINDOW_CHARS = 1 << 20

_LETTERS = np.zeros(0x110000, np.uint32)


def _letters() -> np.ndarray:
    """For each code point its letter in lower case, or 0 if it is no letter."""
    if not _LETTERS.any():
        for point in range(0x110000):
            if (c := chr(point)).isalpha():
                _LETTERS[point] = ord(c.lower()[0])
    return _LETTERS


def trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigrams, the row of each, and how many letters each text has, window by window.

    Anything but letters counts as a gap, and each text begins and ends with one.  A
    window has WINDOW_CHARS trigrams at most, so memory doesn't follow the longest text.
    """
    plain = ["" if t is None else t for t in texts.to_pylist()]
    joined = "\0".join(["", *plain, ""])
    ends = np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)) + 1)
    for low in range(0, len(joined) - 2, WINDOW_CHARS):
        part = joined[low : low + WINDOW_CHARS + 2].encode("utf-32-le", "replace")
        points = _letters()[np.frombuffer(part, np.uint32)].astype(np.uint64)
        first, second, third = points[:-2], points[1:-1], points[2:]
        row = np.searchsorted(ends, np.arange(low, low + len(second)), side="right")
        grams = words.mix(first | second << np.uint64(21) | third << np.uint64(42))
        real = (second > 0) & ((first > 0) | (third > 0))
        yield grams[real], row[real], np.bincount(row, weights=second > 0, minlength=len(plain))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in slices(batch["text"]):
            lang = batch["lang"].slice(low, len(texts)).dictionary_encode()
            for grams, row, _ in trigrams(texts):
                codes = lang.indices.to_numpy()[row]
                for code, name in enumerate(lang.dictionary.to_pylist()):
                    found, count = np.unique(grams[codes == code], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name] * len(found), pa.string()),
                            pa.array(found.view(np.int64)),
                            pa.array(count, pa.int64()),
                        ],
                        names=["lang", "gram", "n"],
                    )


class Filters(NamedTuple):
    """Bloom filters of all languages; slots has a 64-bit word for each 64 of them."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # that a trigram seems to be in a language's filter
    usual: np.ndarray  # share of a language's own trigrams that its filter has


def _places(grams: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(LOOKUPS):
        yield (words.mix(grams + np.uint64(i)) % np.uint64(SLOTS)).astype(np.int64)


def build_filters(
    languages: list[str], owner: np.ndarray, grams: np.ndarray, usual: np.ndarray
) -> Filters:
    """Filters from trigrams and the number of the language that has each."""
    slots = np.zeros(((len(languages) + 63) // 64, SLOTS), np.uint64)
    bit = np.uint64(1) << (owner % 64).astype(np.uint64)
    for place in _places(grams):
        np.bitwise_or.at(slots, (owner // 64, place), bit)
    full = [
        np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))
    ]
    return Filters(languages, slots, np.array(full) ** LOOKUPS, usual)


def identify(texts: pa.Array, filters: Filters) -> tuple[list[str], np.ndarray]:
    """The language of each text and its share of the evidence for the best two."""
    total, letters = np.zeros(len(texts)), np.zeros(len(texts))
    seen = np.zeros((len(filters.languages), len(texts)))
    for grams, row, lettered in trigrams(texts):
        letters += lettered
        total += np.bincount(row, minlength=len(texts))
        present = np.full((len(filters.slots), len(grams)), ~np.uint64(0))
        for place in _places(grams):
            present &= filters.slots[:, place]
        for i in range(len(seen)):
            bits = present[i // 64] >> np.uint64(i % 64) & np.uint64(1)
            seen[i] += np.bincount(row, weights=bits, minlength=len(texts))
    evidence = np.zeros((len(filters.languages) + 1, len(texts)))
    for i, (chance, usual) in enumerate(zip(filters.chance, filters.usual, strict=True)):
        evidence[i] = np.maximum(seen[i] - chance * total, 0) / (1 - chance) / usual
    best = evidence[:-1].argmax(axis=0) if filters.languages else np.zeros(len(texts), int)
    ranked = np.sort(evidence, axis=0)
    top, next_ = ranked[-1], ranked[-2] if filters.languages else ranked[-1]
    score = np.divide(top, top + next_, out=np.zeros(len(texts)), where=top > 0)
    known = letters > 0 if filters.languages else np.zeros(len(texts), bool)
    names = [filters.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    return names, np.where(known, score, 0.0)


def learn(documents: DataFrame) -> Filters:
    """Filters from texts (text) whose language (lang) is known.

    About SAMPLE_ROWS texts of each language are used, chosen by a hash of the text.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = counts.select(
        F.col("lang").alias("of"), (F.lit(1e6 * SAMPLE_ROWS) / F.col("n")).alias("share")
    )
    # One row for each language.
    sample = labelled.join(F.broadcast(share), F.col("lang") == F.col("of")).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")
    )
    grams = (
        sample.select("text", "lang")
        .mapInArrow(_count, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    rates = grams.withColumn("rate", rate)
    typical = rates.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    ).where(F.col("rate") >= TYPICAL * F.col("highest"))
    order = Window.partitionBy("lang").orderBy(F.desc("rate"), "gram")
    chosen = (
        typical.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= LANGUAGE_GRAMS)
        .select("lang", "gram", "rate")
        .toArrow()
    )
    names = chosen["lang"].to_pylist()
    languages = sorted(set(names))
    number = {name: i for i, name in enumerate(languages)}
    owner = np.array([number[n] for n in names], np.int64)
    usual = np.bincount(owner, weights=chosen["rate"].to_numpy(), minlength=len(languages))
    return build_filters(
        languages, owner, chosen["gram"].to_numpy().view(np.uint64), usual
    )


def languages(documents: DataFrame) -> DataFrame:
    """The predicted language of every document.

    Takes doc_id, text and lang.  Returns one row for each row: doc_id, held_out (a
    third of the rows, from which nothing is learned), lang_pred and score.  A text
    without letters, or null, is UNKNOWN with a score of 0; so is every text if no
    language can be learned.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    held_out = F.coalesce(fold == 1, F.lit(False))
    filters = documents.sparkSession.sparkContext.broadcast(learn(documents.where(~held_out)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch["text"]):
                names, score = identify(texts, filters.value)
                part = batch.slice(low, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["held_out"], pa.array(names), pa.array(score)],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        run, f"doc_id {id_type}, held_out boolean, lang_pred string, score double"
    )
