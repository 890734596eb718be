"""Near-duplicate documents by MinHash with tensored banding.

Each text becomes the set of its distinct runs of five words.  Two documents
are linked when their sets overlap by a given share of their union, and the
linked ones form groups.

* Texts with equal sets are one *class* from the start, however many there are.
* A class gets two small collections of eight sketches, each made of two
  MinHash values.  The keys of the 64 tables are the pairs of one sketch from
  either collection, so 32 MinHash values do the work of 256.  Sets that overlap
  by 85 % share a table key with probability 0.9999.
* A table entry with many classes isn't expanded into pairs.  All of its
  classes are compared with its *centre*, the one that shares entries with most
  others: where copies were made from one text, that text.
* Copies of copies may be near each other and not near the centre.  They differ
  from it in the same places as their own source.  So classes that share an
  addition to the centre's set, or a MinHash value of what they lack of it, are
  compared with the one among them that differs least.  Classes that are linked
  with the centre are in one group already and aren't compared again.
* Texts put together from the same passages share entries and aren't near each
  other, and some of them may still lack a link.  So all classes meet once more,
  in tables whose keys take eight MinHash values and hold little but near
  duplicates.  Where an entry has classes of several groups, those outside the
  largest group are compared with that group and with each other, in blocks, by
  fingerprints of one bit for each of 256 MinHash values and then by their full
  sets.  Only links that join two groups come out of that.

Candidates come from sketches; every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm import words
from triplake.llm.tables import Workspace, connected

SHINGLE_WORDS = 5
SKETCHES = 8  # in each of the two collections
VALUES = 2  # MinHash values in a sketch
# Differences are compared in classes that overlap their centre by this share.
NEAR_CENTRE = 70
LACK_VALUES = 8  # MinHash values of what a class lacks of its centre

_rng = np.random.default_rng(20)
_MULTIPLY = _rng.integers(0, 1 << 63, 2 * SKETCHES * VALUES, dtype=np.uint64) * np.uint64(
    2
) + np.uint64(1)
_ADD = _rng.integers(0, 1 << 63, 2 * SKETCHES * VALUES, dtype=np.uint64)

BITS = 256  # in a fingerprint, one for each of so many MinHash values
BAND_VALUES = 8  # of these in a key of the last tables
BLOCK_BYTES = 8 << 20  # of the sets that meet in one place, from either side
_BIT_MULTIPLY = _rng.integers(0, 1 << 63, BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BIT_ADD = _rng.integers(0, 1 << 63, BITS, dtype=np.uint64)

_SLICE_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts a few megabytes at a time, each part with its first row's number."""
    _, starts = words.text_bytes(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(starts, starts[low] + _SLICE_BYTES, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, texts.slice(low, high - low)
        low = high


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted set of word runs of each text (no words: empty)."""
    data, starts = words.text_bytes(texts)
    hashes, bounds = words.hash_words(data, starts, words.SPACED)
    return [
        words.shingle_set(hashes[a:b], shingle)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True)
    ]


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 2 * SKETCHES numbers for each set; no set may be empty."""
    together = np.concatenate(sets)
    bounds = np.cumsum([0, *map(len, sets[:-1])])
    sketches = np.zeros((len(sets), 2 * SKETCHES), np.uint64)
    for i, (times, plus) in enumerate(zip(_MULTIPLY, _ADD, strict=True)):
        least = np.minimum.reduceat(together * times + plus, bounds)
        sketches[:, i // VALUES] = words.mix(sketches[:, i // VALUES] + least)
    return sketches.view(np.int64)


def _fingerprints(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """BITS bits for each set, as numbers of 64, and its keys; no set may be empty."""
    together = np.concatenate(sets)
    bounds = np.cumsum([0, *map(len, sets[:-1])])
    bits = np.zeros((len(sets), BITS // 64), np.uint64)
    bands = np.zeros((len(sets), BITS // BAND_VALUES), np.uint64)
    for i, (times, plus) in enumerate(zip(_BIT_MULTIPLY, _BIT_ADD, strict=True)):
        least = words.mix(np.minimum.reduceat(together * times + plus, bounds))
        bits[:, i // 64] |= (least & np.uint64(1)) << np.uint64(i % 64)
        bands[:, i // BAND_VALUES] = words.mix(bands[:, i // BAND_VALUES] + least + np.uint64(i))
    return bits.view(np.int64), bands.view(np.int64)


def _sketch_texts(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch["text"]):
                sets = shingle_sets(texts, shingle)
                full = [i for i, s in enumerate(sets) if len(s)]
                digests: list[bytes | None] = [None] * len(sets)
                rows: list[np.ndarray | None] = [None] * len(sets)
                if full:
                    for i, row in zip(full, _sketches([sets[i] for i in full]), strict=True):
                        digests[i] = blake2b(sets[i].tobytes(), digest_size=16).digest()
                        rows[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(low, len(texts)),
                        batch["content"].slice(low, len(texts)),
                        pa.array(map(len, sets), pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array(rows, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "content", "n_shingles", "class", "sketches"],
                )

    return run


def _texts_to_sets(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in slices(batch["text"]):
                sets = shingle_sets(texts, shingle)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["class"].slice(low, len(texts)),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        *(pa.array(list(x), pa.list_(pa.int64())) for x in _fingerprints(sets)),
                    ],
                    names=["class", "members", "bits", "bands"],
                )

    return run


def _least_values(members: np.ndarray) -> np.ndarray:
    """LACK_VALUES MinHash values of a set, none of an empty one."""
    if not len(members):
        return members
    pairs = zip(_MULTIPLY[:LACK_VALUES], _ADD[:LACK_VALUES], strict=True)
    return np.array([(members * times + plus).min() for times, plus in pairs], np.uint64)


def _compare(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Whether the sets of a pair overlap enough, and how the first differs from the second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, changed, differences = [], [], []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                one = np.frombuffer(x.as_buffer(), np.uint64)
                other = np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(other, one), len(other) - 1)
                new = one[other[at] != one]
                common = len(one) - len(new)
                union = len(other) + len(new)
                linked.append(100 * common >= percent * union)
                near = 100 * common >= NEAR_CENTRE * union
                changed.append(union - common)
                if near and len(one):
                    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
                    lack = _least_values(other[one[at] != other])
                    differences.append(np.concatenate([new, lack]).view(np.int64))
                else:
                    differences.append(new[:0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["a"],
                    batch["b"],
                    pa.array(linked, pa.bool_()),
                    pa.array(changed, pa.int64()),
                    pa.array(differences, pa.list_(pa.int64())),
                ],
                names=["a", "b", "linked", "changed", "differences"],
            )

    return run


def _entries(work: Workspace, classes: DataFrame) -> DataFrame:
    """The keys of the table entries that each class shares with others."""
    keys = (
        classes.select("class", "sketches", F.posexplode(F.slice("sketches", 1, SKETCHES)))
        .withColumnsRenamed({"pos": "i", "col": "first"})
        .select(
            "class", "i", "first", F.posexplode(F.slice("sketches", SKETCHES + 1, SKETCHES))
        )
        .select("class", F.xxhash64("i", "first", "pos", "col").alias("key"))
    )
    shared = work.keep(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    return work.keep(
        keys.join(shared, "key")
        .groupBy("class")
        .agg(F.sum("n").alias("company"), F.collect_list("key").alias("keys"))
    ).select("class", "company", F.explode("keys").alias("key"))


def _with_centres(work: Workspace, entries: DataFrame) -> DataFrame:
    """Pairs of a class and the centre of a table entry that holds both."""
    centres = work.keep(
        entries.groupBy("key").agg(F.max(F.struct("company", "class")).alias("centre"))
    ).select("key", F.col("centre.class").alias("b"))
    return (
        entries.join(centres, "key")
        .where(F.col("class") != F.col("b"))
        .select(F.col("class").alias("a"), "b")
        .distinct()
    )


def _overlap(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two sorted sets share."""
    at = np.minimum(np.searchsorted(other, one), len(other) - 1)
    return int(np.count_nonzero(other[at] == one))


def _joining_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join the groups of the classes in each place.

    Rows of side 2 are compared with those of side 0, rows of side 1 with each other.
    Classes of groups that a link has joined aren't compared again, so a place gives
    fewer links than it has groups.  Full sets are only compared if sizes and
    fingerprints allow it.  Of the pairs that overlap by ``percent``, about one in a
    million has fingerprints that don't.
    """
    # Half of the MinHash values that differ have different bits.
    share = max(0, 100 - percent) / 200
    most = BITS * share + 5 * (BITS * share * (1 - share)) ** 0.5

    def find(table: pa.Table) -> pa.Table:
        place, side = table["place"].to_numpy(), table["side"].to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["members"]]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
        bits = bits.reshape(-1, BITS // 64)
        roots = table["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.lexsort((side, place))
        links = []
        for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
            group, size, bit = roots[rows], sizes[rows], bits[rows]
            first, last = np.searchsorted(side[rows], [1, 2])
            for a in range(first, len(rows)):
                n = min(a, last)
                least, greatest = np.minimum(size[a], size[:n]), np.maximum(size[a], size[:n])
                fits = (group[:n] != group[a]) & (100 * least >= percent * greatest)
                others = np.flatnonzero(fits)
                differing = np.bitwise_count(bit[others] ^ bit[a]).sum(axis=1)
                near = np.argsort(differing)[: np.count_nonzero(differing <= most)]
                for b in others[near]:
                    if group[b] == group[a]:
                        continue
                    common = _overlap(sets[rows[a]], sets[rows[b]])
                    if 100 * common >= percent * (size[a] + size[b] - common):
                        links.append((rows[a], rows[b]))
                        group[group == group[b]] = group[a]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        found = [table["class"].take(pa.array(end)) for end in (a, b)]
        return pa.Table.from_arrays(found, names=["a", "b"])

    return find


def _blocks(rows: DataFrame, place: str, name: str) -> DataFrame:
    """Into how many blocks of bounded size the sets of each place go."""
    return rows.groupBy(place).agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias(name))


def _dealt(rows: DataFrame, place: str, own: str, other: str, side: Column) -> DataFrame:
    """Each row in a block of ``own``, once for every block of ``other``."""
    blocks = F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
    placed = rows.select("*", F.pmod(F.xxhash64("class"), own).alias("mine"), F.explode(blocks).alias("theirs"))
    placed = placed.withColumn("side", side)
    lower = F.when(F.col("side") == 2, F.col("theirs")).otherwise(F.col("mine"))
    upper = F.when(F.col("side") == 2, F.col("mine")).otherwise(F.col("theirs"))
    at = F.xxhash64(place, lower, upper).alias("place")
    return placed.select("class", "root", "members", "bits", "bytes", "side", at)


def _across_groups(work: Workspace, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between groups of ``links`` whose classes share a key of eight MinHash values.

    Of the classes with one key, those outside its largest group are compared with all
    of that group, and with each other.
    """
    roots = connected(work, links)
    grouped = work.keep(
        sets.join(roots, F.col("class") == F.col("node"), "left").select(
            "class",
            F.coalesce("root", "class").alias("root"),
            "members",
            "bits",
            "bands",
            F.octet_length("members").cast("long").alias("bytes"),
        )
    )
    keys = grouped.select("class", "root", "bytes", F.posexplode("bands").alias("i", "band"))
    keys = keys.select("class", "root", "bytes", F.xxhash64("i", "band").alias("key"))
    present = work.keep(keys.groupBy("key", "root").agg(F.count("*").alias("n")))
    divided = work.keep(
        present.groupBy("key")
        .agg(F.max(F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("key", "groups", F.col("largest.root").alias("largest"))
    )
    outside = work.keep(keys.join(divided, "key").where("root != largest"))
    rows = grouped.select("class", "root", "members", "bits", "bytes")

    seeking = outside.select("class", F.col("largest").alias("target")).distinct()
    seekers = seeking.join(rows, "class")
    wanted = seeking.select("target").distinct()
    members = rows.join(wanted, F.col("root") == F.col("target"))
    counts = work.keep(
        _blocks(seekers, "target", "seeking").join(_blocks(members, "target", "sought"), "target")
    )
    with_largest = _dealt(
        seekers.join(counts, "target"), "target", "seeking", "sought", F.lit(2)
    ).union(_dealt(members.join(counts, "target"), "target", "sought", "seeking", F.lit(0)))

    several = outside.where("groups > 2").select("class", "key", "bytes")
    blocks = work.keep(_blocks(several, "key", "blocks"))
    # Two blocks of a key meet once, and each meets itself.
    order = F.when(F.col("mine") < F.col("theirs"), 0).when(F.col("mine") > F.col("theirs"), 2)
    with_others = _dealt(
        several.select("class", "key").join(blocks, "key").join(rows, "class"),
        "key", "blocks", "blocks", order.otherwise(1),
    )

    both = with_largest.union(with_others)
    size = both.agg(F.sum("bytes")).first()[0] or 0
    part = F.pmod("place", F.lit(size // BLOCK_BYTES + 1))
    return work.keep(
        both.groupBy(part.alias("part")).applyInArrow(_joining_links(percent), "a binary, b binary")
    )


def _confirm(work: Workspace, pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select("class", "members").withColumnsRenamed({"class": side, "members": f"set_{side}"}), side
        )
    return work.keep(
        pairs.select("a", "b", "set_a", "set_b").mapInArrow(
            _compare(percent),
            "a binary, b binary, linked boolean, changed bigint, differences array<bigint>",
        )
    )


def _links(work: Workspace, documents: DataFrame, classes: DataFrame, percent: int, shingle: int):
    entries = _entries(work, classes)
    pairs = work.keep(_with_centres(work, entries))
    compared = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    wanted = classes.join(compared, "class").select(
        "class", F.col("source.doc_id").alias("id"), F.col("source.content").alias("digest")
    )
    sets = work.keep(
        documents.join(
            wanted,
            F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("digest")),
        )
        .select("class", "text")
        .mapInArrow(
            _texts_to_sets(shingle),
            "class binary, members binary, bits array<bigint>, bands array<bigint>",
        )
        .groupBy("class")
        .agg(*(F.first(c).alias(c) for c in ("members", "bits", "bands")))
    )
    first = _confirm(work, pairs, sets, percent)
    differing = first.select("a", "b", "linked", "changed", F.explode("differences").alias("at"))
    sources = (
        differing.groupBy("b", "at")
        .agg(
            F.count("*").alias("sharing"),
            F.bool_and("linked").alias("all_linked"),
            F.min(F.struct("changed", "a", "linked")).alias("least"),
        )
        .where("sharing > 1 and not all_linked")
        .select(
            "b", "at", F.col("least.a").alias("source"), F.col("least.linked").alias("source_linked")
        )
    )
    more = (
        differing.join(work.keep(sources), ["b", "at"])
        .where((F.col("a") != F.col("source")) & ~(F.col("linked") & F.col("source_linked")))
        .select("a", F.col("source").alias("b"))
        .distinct()
    )
    second = _confirm(work, work.keep(more), sets, percent)
    links = first.union(second).where("linked").select("a", "b")
    return links.union(_across_groups(work, sets, links, percent))


def near_duplicates(
    documents: DataFrame, percent: int = 80, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """The near-duplicate group of every document.

    Takes doc_id and text; other columns are ignored.  Returns one row for each
    row: doc_id, content (a hash of the text), n_shingles, component_id and kept.

    Words are separated by white space, with A-Z taken as a-z.  A text of fewer
    words than a shingle has them all as its one shingle; a text without words,
    or null, has none and is alone.  component_id is the smallest doc_id of the
    group, kept says whether it is the row's own.  Rows that repeat a doc_id
    are told apart by their texts.  A null doc_id takes part in a group and
    never names or represents it; kept is then false, or true when the row is
    alone.
    """
    work = Workspace(documents.sparkSession, "minhash")
    documents = documents.select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("content")
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketched = work.keep(
        documents.mapInArrow(
            _sketch_texts(shingle),
            f"doc_id {id_type}, content bigint, n_shingles bigint, class binary, "
            "sketches array<bigint>",
        )
    )
    classes = work.keep(
        sketched.where("class is not null")
        .groupBy("class")
        .agg(
            F.first("sketches").alias("sketches"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("doc_id", "content")).alias("source"),
        )
    )
    roots = connected(work, _links(work, documents, classes, percent, shingle))
    grouped = work.keep(
        classes.join(roots, F.col("class") == F.col("node"), "left").select(
            "class", F.coalesce("root", "class").alias("root"), "least_id"
        )
    )
    names = work.keep(grouped.groupBy("root").agg(F.min("least_id").alias("component")))
    components = work.keep(grouped.join(names, "root").select("class", "component"))
    own = F.coalesce("component", "doc_id")
    return sketched.join(components, "class", "left").select(
        "doc_id",
        "content",
        "n_shingles",
        own.alias("component_id"),
        F.coalesce(F.col("doc_id") == own, own.isNull()).alias("kept"),
    )
