"""Repeated and nearly repeated lines across documents.

A line goes if an earlier document, or an earlier place in the same one, has it
with at most one word changed, added or left out.  Lines meet in a join of their
deletion neighbourhoods: the hashes of the line without each one of its words.

* Equal lines are one line with an earliest place, however often they occur.  This
  holds for short lines too; those of fewer than five words must be equal.
* In Chinese, Japanese, Thai and Lao text characters are compared like words, and
  count as a third of one.
* Lines one edit apart agree in their first or their second half.  Only lines
  that share a half with another one get a neighbourhood.
* A neighbour is hashed with the place of the missing word, to meet lines with
  another word there, and without it, to meet lines that have one word less.  The
  earliest line of each key is all that the others need, so a key makes no pairs.
  The words of both lines are compared before one of them goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm import words
from triplake.llm.minhash_dedup import slices
from triplake.llm.tables import Workspace

LEAST_WORDS = 5  # of a line that may differ in one of them
LEAST_BYTES = 16  # of a shorter line, without its white space

_CHANGED, _SHORTENED, _WHOLE = 0, 1, 2


def _sums(hashes: np.ndarray) -> np.ndarray:
    """Sums of word hashes weighted by place; differences of them identify runs."""
    up, _ = words.powers(len(hashes) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])


def _key(value: np.ndarray | np.uint64, *salt: np.ndarray | int) -> np.ndarray:
    total = np.atleast_1d(np.asarray(value, np.uint64))
    for s in salt:
        total = words.mix(total + np.asarray(s, np.uint64) * np.uint64(words.BASE))
    return total.view(np.int64)


def line_keys(
    hashes: np.ndarray, begin: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The key of each line, and four keys of its halves.

    Two lines that are one edit apart share one of the four at least.
    """
    sums = _sums(hashes)
    _, down = words.powers(len(sums))

    def run(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (sums[high] - sums[low]) * down[low]

    n = end - begin
    keys = []
    for length in (n, n - 1):  # as the line of equal or less length, and as the longer one
        head = length // 2
        keys.append(_key(run(begin, begin + head), length, 1))
        keys.append(_key(run(end - (length - head), end), length, 2))
    return _key(run(begin, end), n), np.column_stack(keys)


def neighbour_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed neighbourhood of a line and the kind of each key."""
    n = len(hashes)
    sums = _sums(hashes)
    # The line without word i: what follows it moves one place to the front.
    moved = (sums[n] - sums[1:]) * np.uint64(words.INVERSE)
    without = sums[:n] + moved
    changed = _key(without, n, np.arange(n))
    shorter = _key(without, n - 1)
    kinds = np.repeat(np.array([_CHANGED, _SHORTENED, _WHOLE], np.int8), [n, n, 1])
    return np.concatenate([changed, shorter, _key(sums[n], n)]), kinds


def _single_characters(data: np.ndarray) -> np.ndarray:
    """Where a character of a script without spaces begins; each has three bytes."""
    lead = (data >= 0xE3) & (data <= 0xE9)
    lead[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    return np.flatnonzero(lead)


def _second_keys(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys that don't depend on those of line_keys; together they tell lines apart."""
    place = np.arange(len(hashes), dtype=np.uint64)
    up, down = words.powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(words.mix(hashes + np.uint64(words.BASE)) * up[place], out=sums[1:])
    return words.mix((sums[end] - sums[begin]) * down[begin]).view(np.int64)


class _Lines(NamedTuple):
    """The lines of LEAST_WORDS words or LEAST_BYTES bytes in some texts."""

    row: np.ndarray  # of the text
    number: np.ndarray  # in the text
    hashes: np.ndarray  # of all words
    begin: np.ndarray
    end: np.ndarray
    wordy: np.ndarray  # whether it has LEAST_WORDS words


def _lines(texts: pa.Array) -> _Lines:
    data, starts = words.text_bytes(texts)
    breaks = np.flatnonzero(data == ord("\n")) + 1
    edges = np.sort(np.concatenate([breaks, starts[:-1]]))
    single = _single_characters(data)
    cuts = np.unique(np.concatenate([edges, single, single + 3, [len(data)]]))
    hashes, bounds = words.hash_words(data, cuts, words.SPACED)
    bounds = bounds[np.searchsorted(cuts, np.append(edges, len(data)))]
    ends = np.append(edges, len(data))
    filled = np.concatenate([[0], np.cumsum(words.SPACED[data])])
    wordy = 3 * np.diff(bounds) - 2 * np.diff(np.searchsorted(single, ends)) >= 3 * LEAST_WORDS
    long = np.flatnonzero(wordy | (np.diff(filled[ends]) >= LEAST_BYTES))
    row = np.searchsorted(starts, edges[long], side="right") - 1
    first = np.searchsorted(edges, starts[row], side="right") - 1
    return _Lines(row, long - first, hashes, bounds[long], bounds[long + 1], wordy[long])


def _list_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in slices(batch["text"]):
            lines = _lines(texts)
            whole, halves = line_keys(lines.hashes, lines.begin, lines.end)
            halves = halves[lines.wordy]
            take = pa.array(lines.row)
            part = batch.slice(low, len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(take),
                    part["content"].take(take),
                    pa.array(lines.number.astype(np.int32)),
                    pa.array(whole),
                    pa.array(_second_keys(lines.hashes, lines.begin, lines.end)),
                    pa.ListArray.from_arrays(
                        np.cumsum([0, *(4 * lines.wordy)]).astype(np.int32), halves.ravel()
                    ),
                ],
                names=["doc_id", "content", "line", "whole", "check", "halves"],
            )


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in slices(batch["text"]):
            part = batch.slice(low, len(texts))
            wanted = [set(x.as_py()) for x in part["lines"]]
            lines = _lines(texts)
            whole, _ = line_keys(lines.hashes, lines.begin, lines.end)
            places = zip(lines.row, lines.number, whole, lines.begin, lines.end, strict=True)
            found = [
                (row, number, key, lines.hashes[a:b].tobytes(), *neighbour_keys(lines.hashes[a:b]))
                for row, number, key, a, b in places
                if number in wanted[row]
            ]
            if not found:
                continue
            rows, numbers, wholes, own, keys, kinds = zip(*found, strict=True)
            sizes = [len(k) for k in keys]
            # The last key of a line is that of the whole line, and has its words.
            spelled = np.full(sum(sizes), None, object)
            spelled[np.cumsum(sizes) - 1] = own
            take = pa.array(np.repeat(rows, sizes))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].take(take),
                    part["content"].take(take),
                    pa.array(np.repeat(np.array(numbers, np.int32), sizes)),
                    pa.array(np.repeat(np.array(wholes, np.int64), sizes)),
                    pa.array(np.concatenate(keys)),
                    pa.array(np.concatenate(kinds)),
                    pa.array(spelled, pa.binary()),
                ],
                names=["doc_id", "content", "line", "whole", "key", "kind", "words"],
            )


def one_word_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two lines differ by one word changed, added or left out."""
    if len(a) > len(b):
        a, b = b, a
    same = a == b[: len(a)]
    front = len(a) if same.all() else int(same.argmin())
    if len(a) == len(b):
        return front < len(a) and bool(same[front + 1 :].all())
    return len(a) + 1 == len(b) and bool((a[front:] == b[front + 1 :]).all())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines whose words are one edit from those of the earlier line."""
    for batch in batches:
        pairs = zip(batch["words"], batch["earlier"], strict=True)
        near = [
            one_word_apart(*(np.frombuffer(side.as_buffer(), np.uint64) for side in pair))
            for pair in pairs
        ]
        yield batch.select(["whole"]).filter(pa.array(near, pa.bool_()))


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, repeated in zip(batch["text"], batch["repeated"], strict=True):
            if gone := set(repeated.as_py() or ()):
                lines = text.as_py().split("\n")
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
            else:
                texts.append(text.as_py())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(texts, batch["text"].type) if name == "text" else batch[name]
                for name in batch.schema.names
            ],
            names=batch.schema.names,
        )


def _same_document(id_: str, content: str) -> Column:
    return F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col("content") == F.col(content))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """The numbers of the lines that an earlier line repeats, for each document.

    Takes doc_id, text and content (a hash of the text).  Returns id, digest and
    repeated, for the documents with such lines.
    """
    work = Workspace(documents.sparkSession, "lines")
    documents = documents.select("doc_id", "content", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {id_type}, content bigint, line int, whole bigint"
    lines = work.keep(
        documents.mapInArrow(_list_lines, f"{place}, check bigint, halves array<bigint>")
    )
    at = F.struct("doc_id", "content", "line")
    firsts = work.keep(lines.groupBy("whole", "check").agg(F.min(at).alias("first")))

    halves = lines.select("whole", F.explode("halves").alias("half"))
    shared = work.keep(
        halves.groupBy("half")
        .agg(F.min("whole").alias("one"), F.max("whole").alias("other"))
        .where("one != other")
        .select("half")
    )
    suspects = halves.join(shared, "half").select("whole").distinct().join(firsts, "whole")
    wanted = suspects.groupBy(
        F.col("first.doc_id").alias("id"), F.col("first.content").alias("digest")
    ).agg(F.collect_set("first.line").alias("lines"))
    keys = work.keep(
        documents.join(wanted, _same_document("id", "digest"))
        .select("doc_id", "content", "text", "lines")
        .mapInArrow(_neighbourhoods, f"{place}, key bigint, kind tinyint, words binary")
    )
    spelled = work.keep(
        keys.where("words is not null").groupBy("whole").agg(F.first("words").alias("words"))
    )
    met = F.struct("doc_id", "content", "line", "whole")

    def earliest(kind: int) -> Column:
        return F.min(F.when(F.col("kind") == kind, met))

    meetings = work.keep(
        keys.groupBy("key").agg(
            earliest(_CHANGED).alias("changed"),
            earliest(_SHORTENED).alias("shortened"),
            earliest(_WHOLE).alias("entire"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    partner = (
        F.when(F.col("kind") == _CHANGED, F.col("changed"))
        .when(F.col("kind") == _SHORTENED, F.col("entire"))
        .otherwise(F.col("shortened"))
    )
    pairs = (
        keys.join(meetings, "key")
        .where(partner < met)
        .select("whole", partner["whole"].alias("partner"))
        .distinct()
    )
    earlier = spelled.withColumnsRenamed({"whole": "partner", "words": "earlier"})
    near = work.keep(
        work.keep(pairs)
        .join(spelled, "whole")
        .join(earlier, "partner")
        .select("whole", "words", "earlier")
        .mapInArrow(_verify, "whole bigint")
        .distinct()
    ).withColumn("near", F.lit(True))
    return work.keep(
        lines.drop("halves")
        .join(firsts, ["whole", "check"])
        .join(near, "whole", "left")
        .where(F.col("near").isNotNull() | (F.col("first") < at))
        .groupBy(F.col("doc_id").alias("id"), F.col("content").alias("digest"))
        .agg(F.collect_set("line").alias("repeated"))
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that an earlier line repeats.

    Takes doc_id and text among other columns, which stay as they are; adds
    n_removed, in place of any such column.  Lines end at newlines and are compared
    word by word, A-Z taken as a-z.  Lines of fewer than LEAST_WORDS words stay
    unless an earlier one is equal and has LEAST_BYTES bytes.
    Documents are in the order of doc_id (null first), then of a hash of the text;
    rows that agree in both share their fate.  A chain of small changes counts as
    repeated throughout, as each line has an earlier one beside it.  A text that
    loses all its lines is empty; a null text stays null.
    """
    columns = [c for c in documents.columns if c != "n_removed"]
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    found = repeated_lines(documents.select("doc_id", "text", hashed.alias("content")))
    record = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("record")
    marked = documents.select(record, "doc_id", "text", hashed.alias("content")).join(
        found, _same_document("id", "digest"), "left"
    )
    cleaned = marked.select("record", "text", "repeated")
    cleaned = cleaned.mapInArrow(_drop_lines, cleaned.schema)
    return cleaned.select(
        *(F.col("text") if c == "text" else F.col(f"record.`{c}`") for c in columns),
        F.greatest(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"),
    )
