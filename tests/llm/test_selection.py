"""Importance resampling, quality rules and spelling variants against plain Python."""

import collections
import hashlib
import math
import re
import zlib

import pytest
from pyspark.sql import functions as F

from triplake import session
from triplake.llm import importance_resampling, quality_rules, spelling_variants

LONG = "Ein ruhiger Morgen am Fluss, " * 90_000
TEXTS = [
    None, "", " \n\t", "one", "Café CAFÉ café 2024 a-b a b 中文 x",
    "the quick brown fox jumps over the lazy dog " * 3, "the quick brown fox jumps over the lazy dog " * 3,
    " ".join(f"word{i}" for i in range(300)), LONG,
    "\n".join(["same line here"] * 4 + [f"line {i} of many more" for i in range(12)]),
]


@pytest.fixture(autouse=True)
def _session(spark):
    session.prepare(spark)


@pytest.fixture()
def documents(spark):
    """Rows with columns that clash with those of the operators."""
    rows = [(i, text, "x", "y", 1) for i, text in enumerate(TEXTS)] + [(5, "a second text of this id " * 5, "x", "y", 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, word string, n int").repartition(3)


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), found


def drawn(rows, target, longest, percent, buckets=10_000):
    """Resampling in plain Python."""
    sides = []
    for texts in ([t for _, t in rows], target):
        sides.append(collections.Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, longest)[1]))
    s, t = sides
    everything, wanted = sum(s.values()) + buckets, sum(t.values()) + buckets
    out = []
    for doc_id, text in rows:
        words, found = features(text, longest)
        places = [zlib.crc32(f.encode()) % buckets for f in found]
        total = sum(math.floor(1000 * math.log((t[b] + 1) * everything / ((s[b] + 1) * wanted))) for b in places)
        weight = total // len(found) if found else 0
        number = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((number + 0.5) / 2**32)))
        out.append((doc_id, words, len(found), weight, weight + noise))
    order = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {id(r): i for i, r in enumerate(order[: percent * len(order) // 100], 1)}
    return sorted((*r, ranks.get(id(r))) for r in out)


@pytest.mark.parametrize("longest, frequent", [(1, 50_000), (2, 50_000), (2, 5)])
def test_drawn_documents_equal_those_of_plain_python(spark, documents, longest, frequent):
    target = spark.createDataFrame([("lazy dog jumps",), (None,), ("café 2024",)], "text string")
    found = importance_resampling.resample(documents, target, longest, percent=60, frequent=frequent)
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    expected = drawn(rows, ["lazy dog jumps", None, "café 2024"], longest, 60)
    assert sorted(tuple(r) for r in found.collect()) == expected
    ids = {r[0] for r in expected if r[5]}
    assert {r["doc_id"] for r in importance_resampling.drawn_documents(documents, found).collect()} == ids


def test_resampling_of_empty_tables(spark, documents):
    none = documents.limit(0)
    assert importance_resampling.resample(none, documents).count() == 0
    assert importance_resampling.resample(documents, none).count() == len(TEXTS) + 1


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered),
    )


def test_quality_counts_equal_those_of_plain_python(documents):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.judge(documents).collect()
    expected = sorted(counts(r["text"]) for r in documents.collect())
    assert sorted(tuple(r[c] for c in columns) for r in judged) == expected
    for r in judged:
        failed = r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"]
        assert r["base_failed"] == failed and not (failed and r["kept"])
    assert quality_rules.judge(documents.limit(0)).count() == 0


def test_rules_tell_prose_from_menus_shouting_and_stutter(spark):
    prose = "We walked along the river until the light was gone and then turned back home, tired but glad. "
    texts = {
        "prose": prose + "On the way we met two friends who had come by train.",
        "menu": " | ".join(["Home", "News", "Contact", "About us", "Imprint"] + [f"Page{i}" for i in range(20)]),
        "shouting": " ".join(f"BUY{chr(65 + i)} NOW!!" for i in range(20)),
        "stutter": " ".join(f"{w} {w} {w} {w}" for w in prose.split()),
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    kept = quality_rules.judge(rows).where("kept").select("doc_id").collect()
    assert [r["doc_id"] for r in kept] == ["prose"]


def test_rules_run_by_rejections_for_their_cost(spark):
    sample = spark.range(400).select((F.col("id") % 10).alias("x"), F.repeat(F.lit("ab "), 3000).alias("text"))
    slow = F.regexp_count("text", F.lit(r"(a|b)+\s")) < 0
    rules = [
        quality_rules.Rule("slow", slow | (F.col("x") < 5)),
        quality_rules.Rule("never", F.col("x") > 10),
        quality_rules.Rule("fast", F.col("x") < 4),
    ]
    order = [rule.name for rule in quality_rules.cheapest_first(rules, sample)]
    assert order == ["fast", "slow", "never"]


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_pairs(spark):
    base = ["language", "straight", "caféterie", "l" * 4000]
    edits = {w: {w, w[1:], w[:3] + w[4:], w + "s", "x" + w[1:], w[:2] + "é" + w[3:], w[:-1] + "q", w[::-1]} for w in base}
    edits["language"] |= {"languages", "lamguages", "lamguagés", "langauge"}
    words = [w for group in edits.values() for w in sorted(group)]
    texts = [" ".join([w.upper() if i % 3 == 0 and w.isascii() else w] * (2 + (i * 37) % 90)) for i, w in enumerate(words)]
    rows = [(t, "x") for t in texts + [None, "", "short words only", "once123again"]]
    found = spelling_variants.variants(spark.createDataFrame(rows, "text string, n string").repartition(4)).collect()
    n = {w: 2 + (i * 37) % 90 for i, w in enumerate(words)}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 10 * n[w]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {w: (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == expected
    assert form
    assert spelling_variants.variants(spark.createDataFrame([], "text string")).count() == 0


def test_branches_of_any_depth_give_the_same_pairs(spark):
    words = spark.createDataFrame(
        [(a + b + "ing", 2) for a in ("stat", "stra", "tast", "rest") for b in ("en", "ne", "er", "e", "ern", "")], "word string, n bigint"
    )
    found = [sorted(map(tuple, spelling_variants.near_words(words, levels).collect())) for levels in (1, 3, 6)]
    names = [r["word"] for r in words.collect()]
    assert found[0] == found[1] == found[2] == sorted((a, b, 2) for a in names for b in names if one_apart(a, b))
