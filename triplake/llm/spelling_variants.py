"""Group spelling variants: rare words one letter away from a much more frequent one.

Each word is a vector: how many letters it has in all, then how many of each group of
letters.  The vectors form a trie, one count a level.  A changed, added or dropped
letter moves at most one count up and one down, so a search through the trie may spend
one surplus and one deficit; the words at the leaves it reaches are compared letter by
letter.

The first levels deal the trie out: every branch is a group of rows of its own, and a
word goes to all branches that its budget reaches.  More words get more of these
levels, so branches stay small at any size of the vocabulary.

A pair of words is searched for from one side only: the one with fewer letters, or
else the one with fewer letters in the first group that differs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace
from triplake.llm.words import mix

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form is at least so many times as frequent as its variant.
TIMES = 10

# Frequent letters have a level of their own.  All others, accented ones too, share the last.
GROUPS = ["e", "n", "a", "i", "t", "r", "s", "o", "h", "l", "d", "u", "c", "gm", "bp", "fvw"]
LEVELS = len(GROUPS) + 1
# Branches are meant to hold about this many words.  Words have about eight common
# lengths, and each level after that divides a branch by four.
BRANCH_WORDS = 10_000
COMMON_LENGTHS, COMMON_COUNTS = 8, 4
# States of a search that are looked at together.
BLOCK = 1 << 18
STRETCH = 1 << 20

_GROUP = np.full(256, len(GROUPS), np.uint8)
for _i, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode())] = _i

# Letters are those of Latin-1, one byte each.
_LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0)
_GAPS = bytes(set(range(256)) - set(_LETTERS))
_SPACED = bytes.maketrans(_GAPS, b" " * len(_GAPS))

# What a search may still spend.  An entry of the trie isn't a search.
ENTRY, SURPLUS_THEN_DEFICIT, DEFICIT, SURPLUS, NOTHING = range(5)


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word and n of all runs of letters, with A-Z in lower case; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"]:
                data = (text.as_py() or "").encode("latin-1", "replace").lower().translate(_SPACED)
                low = 0
                while low < len(data):
                    high = data.find(b" ", low + STRETCH)
                    high = len(data) if high < 0 else high
                    seen.update(data[low:high].split())
                    low = high
            found = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                names=["word", "n"],
            )

    counts = documents.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the places of its words, and their letters as a matrix."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        letters = np.frombuffer(b"".join([words[i] for i in at]), np.uint8)
        yield at, letters.reshape(len(at), size)


def _vectors(letters: np.ndarray, levels: int = LEVELS) -> np.ndarray:
    """How many letters of each group every word has."""
    groups = _GROUP[letters]
    return np.stack([(groups == g).sum(axis=1) for g in range(levels)], axis=1)


def _branch(length: int, counts: np.ndarray) -> np.ndarray:
    """The number of the branch for a length and the counts of the first levels."""
    key = np.full(len(counts), length, np.uint64)
    for column in counts.T:
        key = mix(key + np.uint64(1)) + column.astype(np.uint64)
    return mix(key).view(np.int64)


def _reached(vectors: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """What remains to spend, which words and in which branch, for all branches they reach."""
    every = np.arange(len(vectors))
    yield ENTRY, every, _branch(length, vectors)
    yield SURPLUS_THEN_DEFICIT, every, _branch(length, vectors)
    yield SURPLUS, every, _branch(length + 1, vectors)
    for i in range(vectors.shape[1]):
        more = vectors.copy()
        more[:, i] += 1
        yield DEFICIT, every, _branch(length, more)
        yield NOTHING, every, _branch(length + 1, more)
        for j in range(i + 1, vectors.shape[1]):
            has = np.flatnonzero(vectors[:, j])
            less = more[has]
            less[:, j] -= 1
            yield NOTHING, has, _branch(length, less)


def _deal(levels: int):
    """A function that sends each word to its own branch and to those that it searches."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.encode("latin-1") for w in batch["word"].to_pylist()]
            for at, letters in _by_length(words):
                for left, some, branch in _reached(_vectors(letters, levels), letters.shape[1]):
                    rows = batch.take(pa.array(at[some]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(branch), pa.array(np.full(len(some), left, np.int8)), rows["word"], rows["n"]],
                        names=["branch", "budget", "word", "n"],
                    )

    return deal


class Trie:
    """Words of one length by the counts of their letter groups."""

    def __init__(self, letters: np.ndarray, vectors: np.ndarray):
        order = np.lexsort(vectors.T[::-1])
        self.order = order
        self.letters = letters[order]
        self.width = letters.shape[1] + 2
        # Children of all nodes of a level, as node * width + count, in order.
        self.children = []
        node = np.zeros(len(vectors), np.int64)
        for counts in vectors[order].T:
            keys, node = np.unique(node * self.width + counts, return_inverse=True)
            self.children.append(keys)
        self.starts = np.searchsorted(node, np.arange(len(self.children[-1]) + 1))

    def search(
        self, vectors: np.ndarray, budget: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Which search reaches which word, and what it has left there."""
        stack = [(0, (np.arange(len(vectors)), np.zeros(len(vectors), np.int64), budget))]
        while stack:
            level, state = stack.pop()
            if len(state[0]) > BLOCK:
                half = len(state[0]) // 2
                stack += [(level, tuple(s[half:] for s in state)), (level, tuple(s[:half] for s in state))]
            elif level < len(self.children):
                if len(state[0]):
                    stack.append((level + 1, self._descend(level, vectors[:, level], *state)))
            else:
                search, node, left = state
                sizes = self.starts[node + 1] - self.starts[node]
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                word = np.repeat(self.starts[node], sizes) + within
                yield np.repeat(search, sizes), word, np.repeat(left, sizes)

    def _descend(self, level, counts, search, node, budget):
        """The children that each state reaches, with what it has left there."""
        keys = self.children[level]
        same = node * self.width + counts[search]
        more = np.flatnonzero((budget == SURPLUS_THEN_DEFICIT) | (budget == SURPLUS))
        less = np.flatnonzero((budget == DEFICIT) & (counts[search] > 0))
        found = []
        for some, step, left in (
            (np.arange(len(search)), 0, budget),
            (more, 1, np.where(budget[more] == SURPLUS, NOTHING, DEFICIT)),
            (less, -1, np.full(len(less), NOTHING)),
        ):
            key = same[some] + step
            child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            real = keys[child] == key
            found.append((search[some[real]], child[real], left[real]))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by one letter, changed or added in ``long``."""
    size = short.shape[1]
    if size == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    front = np.cumprod(short == long[:, :size], axis=1, dtype=np.int64).sum(axis=1)
    back = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1, dtype=np.int64).sum(axis=1)
    return front + back >= size


def _near_in_branch(levels: int):
    """A function that finds the near words of one branch, in both directions."""

    def find(table: pa.Table) -> pa.Table:
        budget = table["budget"].to_numpy().astype(np.int64)
        words = [w.encode("latin-1") for w in table["word"].to_pylist()]
        by_length = {letters.shape[1]: (at, letters) for at, letters in _by_length(words)}
        none = np.zeros(0, np.int64)
        word, near = [none], [none]
        for length, (at, letters) in by_length.items():
            entry = budget[at] == ENTRY
            if not entry.any():
                continue
            trie = Trie(letters[entry], _vectors(letters[entry])[:, levels:])
            places = at[entry][trie.order]
            same, longer = (SURPLUS_THEN_DEFICIT, DEFICIT, NOTHING), (SURPLUS, NOTHING)
            for size, kinds in ((length, same), (length - 1, longer)):
                rows, others = by_length.get(size, (none, letters[:0]))
                some = np.isin(budget[rows], kinds)
                rows, others = rows[some], others[some]
                if not len(rows):
                    continue
                for search, leaf, left in trie.search(_vectors(others)[:, levels:], budget[rows]):
                    close = one_letter_apart(others[search], trie.letters[leaf])
                    a, b = rows[search[close]], places[leaf[close]]
                    # Two words with the same vector find each other, one from each side.
                    alone = left[close] != SURPLUS_THEN_DEFICIT
                    word += [a, b[alone]]
                    near += [b, a[alone]]
        at, to = (pa.array(np.concatenate(side)) for side in (word, near))
        columns = [table["word"].take(at), table["word"].take(to), table["n"].take(to)]
        return pa.Table.from_arrays(columns, names=["word", "near", "near_n"])

    return find


def near_words(words: DataFrame, levels: int) -> DataFrame:
    """word, near and near_n for all pairs of words (word, n) that are one letter apart.

    Each pair comes in both directions.  ``levels`` counts of the trie decide a branch.
    """
    dealt = words.mapInArrow(_deal(levels), "branch bigint, budget tinyint, word string, n bigint")
    return dealt.groupBy("branch").applyInArrow(
        _near_in_branch(levels), "word string, near string, near_n bigint"
    )


def with_roots(work: Workspace, forms: DataFrame) -> DataFrame:
    """word and root: the last form that is reached from each word of ``forms`` (word, form).

    Forms grow more frequent from step to step, so there are few steps and no circles.
    """
    roots = work.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("next"))
        stepped = work.keep(roots.join(further, F.col("root") == F.col("at"), "left").drop("at"))
        roots = stepped.select("word", F.coalesce("next", "root").alias("root"))
        if stepped.where("next is not null").isEmpty():
            return roots


def variants(
    documents: DataFrame,
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    times: int = TIMES,
) -> DataFrame:
    """The words of all texts, each with the more frequent word it is a variant of.

    Takes text.  Words are runs of Latin letters with A-Z in lower case, at least
    ``least_letters`` long and found ``least_count`` times.  Returns word, n, n_near (how
    many words are one letter away), form (the most frequent of these if it is at least
    ``times`` times as frequent, the first in order of code points among equals), form_n
    and root (the form's form and so on, or the word itself).  Null and empty texts have
    no words, repeated rows count each time, and other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "spelling-variants")
    words = work.keep(count_words(documents, least_letters).where(F.col("n") >= least_count))
    branches = max(1.0, words.count() / BRANCH_WORDS / COMMON_LENGTHS)
    levels = 1 + math.floor(math.log(branches, COMMON_COUNTS))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words, min(levels, LEVELS - 1)).groupBy("word").agg(F.count("*").alias("n_near"), best)
    chosen = F.when(-F.col("best.n") >= F.col("n") * times, F.col("best"))
    joined = work.keep(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            chosen["near"].alias("form"),
            (-chosen["n"]).alias("form_n"),
        )
    )
    roots = with_roots(work, joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
