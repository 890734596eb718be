"""Rules that tell text worth training on from menus, shouting and repetition.

A text is rejected as soon as one rule fails, so the order of the rules changes the
work and never the verdict.  Each rule's cost and the texts it rejects are measured
on a sample; the rules then run by rejections per cost, each judged on the texts
that the rules before it leave.  All of it are column expressions.

Runs of words are told apart by 64-bit hashes within one text: with a million words
in a text, the chance that two different runs are taken as equal is below 1e-7.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace

LEAST_WORDS = 20
REPEATED_PERCENT = 30
RUN = 8
SYMBOLS = r"[#*$%&|<>]"
SPACE = r"[\x20\x09-\x0D]+"

# About this many texts are measured to order the rules.
SAMPLE_ROWS = 2_000


class Rule(NamedTuple):
    """``rejects`` is true for a text that breaks the rule; null counts as false."""

    name: str
    rejects: Column


def _share(part: Column, whole: Column, percent: int) -> Column:
    """Whether ``part`` is more than so many percent of ``whole``."""
    return part * 100 > whole * percent


def default_rules() -> list[Rule]:
    """Rules over ``text`` and the counts of :func:`with_counts`."""
    text, words, lines = F.col("text"), F.col("n_words"), F.col("n_lines")

    def found(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return [
        Rule("symbols", _share(F.col("n_symbols"), words, 10)),
        # One or two lines that a short text has twice are no pattern.
        Rule("repeated lines", (F.col("n_dup_lines") > 2) & _share(F.col("n_dup_lines"), lines, 30)),
        Rule("word length", ~F.col("word_chars").between(words * 2, words * 20)),
        Rule("capitals", _share(found(r"\p{Lu}{2,}+"), words, 50)),
        Rule("words without letters", _share(found(r"\s[!-@\[-`{-~]++(?!\S)"), words, 30)),
        Rule("stutter", _share(found(r"\s(\S++)(?=\s\1(?!\S))"), words, 20)),
        Rule("cut lines", _share(found(r"(?m)(?:\.\.\.|…)[ \t\r]*$"), lines, 30)),
        Rule("bullets", _share(found(r"(?m)^[ \t]*[-*•‣▪◦] "), lines, 90)),
    ]


def _repeated_words(runs: Column) -> Column:
    """Words covered by runs that occur twice or more, from (hash, place) in order of hash."""
    last = F.size(runs) - 1

    def same(i: Column, j: Column) -> Column:
        return F.get(runs, i)["hash"] == F.get(runs, j)["hash"]

    repeated = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.when(
            F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)),
            F.get(runs, i)["place"],
        ),
    )
    # In order of place, each run adds what the one before doesn't cover.
    return F.aggregate(
        F.sort_array(F.array_compact(repeated)),
        F.struct(F.lit(0).alias("words"), F.lit(-RUN).alias("place")),
        lambda seen, place: F.struct(
            (seen["words"] + F.least(F.lit(RUN), place - seen["place"])).alias("words"),
            place.alias("place"),
        ),
        lambda seen: seen["words"],
    )


def _once(value: Column) -> Column:
    """``value``, computed where it stands.

    A filter on it would otherwise be moved below the projection, with the whole
    expression copied into the filter for every use.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def with_counts(documents: DataFrame) -> DataFrame:
    """doc_id, text and the counts that rules use; a null text counts as empty.

    Words are what white space separates.  n_words counts them, word_chars their
    characters, n_symbols the characters of SYMBOLS and n_lines the lines with a word,
    of which n_dup_lines equal an earlier one.  n_repeat_words counts the words in runs
    of eight that the text has more than once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select(
        "doc_id", "text", F.array_remove(F.split(text, SPACE, -1), "").alias("words"), lines.alias("lines")
    )
    counted = split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    kept = [c for c in counted.columns if c != "hashes"]
    starts = F.sequence(F.lit(0), F.size("hashes") - RUN)
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(RUN)]))
    hashed = counted.select(*kept, F.when(F.size("hashes") >= RUN, runs).alias("runs"))
    places = F.transform("runs", lambda run, i: F.struct(run.alias("hash"), i.alias("place")))
    # Most texts have no run twice, and are done here.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = hashed.select(*kept, F.when(repeats, F.sort_array(places)).alias("runs"))
    repeated = F.when(F.col("runs").isNull(), 0).otherwise(_repeated_words(F.col("runs")))
    return ordered.select(*kept, _once(repeated.cast("long")).alias("n_repeat_words"))


def cheapest_first(rules: list[Rule], sample: DataFrame) -> list[Rule]:
    """The rules in the order in which they reject the most of ``sample`` per time."""
    clock = F.call_function("java_method", F.lit("java.lang.System"), F.lit("nanoTime"))
    timed = sample.select(
        *[
            F.struct(clock.alias("begin"), rule.rejects.alias("rejects"), clock.alias("end")).alias(str(i))
            for i, rule in enumerate(rules)
        ]
    )
    rejects = [F.coalesce(F.col(f"`{i}`.rejects"), F.lit(False)).alias(f"r{i}") for i in range(len(rules))]
    costs = [
        F.sum(F.col(f"`{i}`.end").cast("long") - F.col(f"`{i}`.begin").cast("long")).alias(f"c{i}")
        for i in range(len(rules))
    ]
    # One row for each set of rules that some text breaks.
    groups = timed.groupBy(*rejects).agg(F.count("*").alias("texts"), *costs).collect()
    cost = [max(1, sum(g[f"c{i}"] for g in groups)) for i in range(len(rules))]
    order, left = [], set(range(len(rules)))
    while left:
        gain = {i: sum(g["texts"] for g in groups if g[f"r{i}"]) / cost[i] for i in left}
        best = max(sorted(left, key=lambda i: cost[i]), key=gain.__getitem__)
        order.append(rules[best])
        left.remove(best)
        groups = [g for g in groups if not g[f"r{best}"]]
    return order


def judge(
    documents: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Which documents are worth keeping, with the counts behind it.

    Takes doc_id and text and returns one row for each row, in the columns of
    :func:`with_counts` and two more.  base_failed is true for a text of fewer than
    LEAST_WORDS words (a null or empty one too) and for one that repeats more than
    REPEATED_PERCENT percent of its words; kept is true for the others if no rule
    rejects them.  Other columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    counted = with_counts(documents)
    base = (F.col("n_words") < LEAST_WORDS) | _share(
        F.col("n_repeat_words"), F.col("n_words"), REPEATED_PERCENT
    )
    judged = counted.withColumn("base_failed", base)
    rows = documents.count()
    if rows and len(rules) > 1:
        work = Workspace(documents.sparkSession, "quality-rules")
        sample = documents.select("doc_id", "text").sample(min(1.0, sample_rows / rows), seed=1)
        rules = cheapest_first(rules, work.keep(with_counts(sample)).where(~base))
    # Each condition is only evaluated where the ones before it are false.
    verdict = F.when(F.col("base_failed"), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects, False)
    return judged.withColumn("kept", _once(verdict.otherwise(True)))
