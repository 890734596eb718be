"""Groups of near duplicates against brute-force versions."""

import random
import re

import numpy as np
import pytest

from triplake.llm import embedding_dedup, minhash_dedup

CHANCE = random.Random(3)


def _groups(nodes: list, linked: set[tuple]) -> dict:
    """The smallest node that each can reach."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def _shingles(text: str | None) -> frozenset:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not found:
        return frozenset()
    n = min(5, len(found))
    return frozenset(tuple(found[i : i + n]) for i in range(len(found) - n + 1))


def _family(base: list[str], copies: int, edits: int) -> list[str]:
    out = []
    for _ in range(copies):
        copy = list(base)
        for _ in range(CHANCE.randint(0, edits)):
            copy[CHANCE.randrange(len(copy))] = f"w{CHANCE.random()}"
        out.append(" ".join(copy))
    return out


def test_documents_equal_brute_force(spark):
    # Made-up words; copies of copies, texts of few words, repeated and empty ones.
    base = [f"a{i}" for i in range(150)]
    texts = [" ".join(base), *_family(base, 40, 6)]
    texts += _family(texts[5].split(" "), 30, 5)
    texts += _family([f"b{i}" for i in range(60)], 12, 2)
    texts += ["One two", "one  TWO", "one", "", None, "   ", "\n", "Ä b c d e f", "ä b c d e f"]
    texts += [" ".join(f"{k}-{i}" for i in range(30)) for k in range(20)]
    texts += [" ".join(f"x{i}" for i in range(30_000))] * 2
    rows = list(enumerate(texts))
    CHANCE.shuffle(rows)
    sets = {i: _shingles(t) for i, t in rows}
    linked = {
        (i, j)
        for i, a in sets.items()
        for j, b in sets.items()
        if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b)
    }
    expected = _groups(list(sets), linked)
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    found = minhash_dedup.near_duplicates(frame, percent=85).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == expected[row.doc_id], row
        assert row.kept == (row.doc_id == row.component_id)


def test_documents_of_shared_passages(spark):
    """Texts made of the same passages, each with a near copy (made-up words)."""
    chance = random.Random(12)
    passages = [[f"p{k}-{i}" for i in range(30)] for k in range(14)]
    texts = []
    for _ in range(1000):
        text = [w for p in chance.sample(passages, 10) for w in p]
        texts.append(" ".join(text))
        for at in chance.sample(range(300), 2):
            text[at] = f"n{chance.random()}"
        texts.append(" ".join(text))
    sets = [_shingles(t) for t in texts]
    places = {s: i for i, s in enumerate(set().union(*sets))}
    holds = np.zeros((len(sets), len(places)), np.float32)
    for row, own in zip(holds, sets, strict=True):
        row[[places[s] for s in own]] = 1
    common, sizes = holds @ holds.T, holds.sum(axis=1)
    linked = np.argwhere(100 * common >= 80 * (sizes[:, None] + sizes - common))
    expected = _groups(list(range(len(texts))), set(map(tuple, linked.tolist())))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash_dedup.near_duplicates(frame).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_documents_odd_keys(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (4, text), (4, text), (4, "something else"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(
        (str(r.doc_id), r.n_shingles, str(r.component_id), r.kept)
        for r in minhash_dedup.near_duplicates(frame).collect()
    )
    assert found == [
        ("4", 1, "4", True),
        ("4", 3, "4", True),
        ("4", 3, "4", True),
        ("None", 0, "None", True),
        ("None", 3, "4", False),
    ]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_dedup.near_duplicates(empty).collect() == []


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_vectors_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 16))
    rows = [*centres, *(centres[0] + 0.05 * rng.normal(size=(60, 16)))]
    rows += [*(centres[1] + 0.1 * rng.normal(size=(20, 16))), *[centres[2]] * 30]
    rows += [centres[3] * 1e-200, centres[3] * 1e200]
    x = np.array(rows)
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    expected = _groups(list(range(len(x))), set(zip(*map(np.ndarray.tolist, np.nonzero(close)), strict=True)))
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    data = [(i, r.tolist()) for i, r in enumerate(x)]
    data += [(1000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    found = {
        r.vec_id: r
        for r in embedding_dedup.near_duplicate_vectors(frame, block_rows=block_rows).collect()
    }
    assert len(found) == len(data)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id) == (close[i].sum(), expected[i])
        assert found[i].kept == (expected[i] == i)
    for i in range(len(odd)):
        row = found[1000 + i]
        assert (row.n_links, row.component_id, row.kept) == (0, 1000 + i, True)


def test_vectors_recall_with_many_cells(spark, monkeypatch):
    """Few visits for many cells still find nearly all pairs."""
    monkeypatch.setattr(embedding_dedup, "MAX_CELLS", 40)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(12_000, 32))
    x[6000:] = x[:6000] + 0.35 * rng.normal(size=(6000, 32))  # cosines of about 0.94
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    truth = int(((unit[:6000] * unit[6000:]).sum(axis=1) >= 0.9).sum())
    frame = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"
    )
    found = embedding_dedup.near_duplicate_vectors(frame).agg({"n_links": "sum"}).first()[0] / 2
    assert truth > 5000
    assert 0.95 * truth <= found <= truth + 5


def test_vectors_of_a_large_group_in_many_cells(spark):
    """Unequal copies of one vector fill most of 250 cells; every link counts."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(12_000, 32))
    x[:10_000] = x[0] + 0.25 * rng.normal(size=(10_000, 32))  # cosines of about 0.95 with each other
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = np.concatenate([(part @ unit.T >= 0.9).sum(axis=1) - 1 for part in np.split(unit, 12)])
    frame = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"
    )
    found = embedding_dedup.near_duplicate_vectors(frame, block_rows=48).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(links.tolist()))


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found = embedding_dedup.near_duplicate_vectors(frame).collect()
    assert [tuple(r) for r in found] == [(1, 0, 1, True)]
    assert embedding_dedup.near_duplicate_vectors(frame.limit(0)).collect() == []
