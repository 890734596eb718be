"""Toxic documents by a weighted finite-state grammar of abusive clauses.

A clause is matched by an insult, or by a threat that is aimed at someone.  Small
transducers read the clause and change the weight of what matched: a target on
either side ("you", "this") raises it; a negation or reported speech in front lowers
it.  A document is scored by the sum over its matched clauses, so a word of a
closed class counts for nothing alone.

The words of the closed classes and what they do to a weight are given.  Insults are
learned: word stems that labelled toxic texts have and others don't.  So is the sum
from which a document is toxic.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm import words
from triplake.llm.minhash_dedup import slices
from triplake.llm.tables import Workspace

# The classifier is fitted on about this many labelled rows at most.
SAMPLE_ROWS = 20_000
STEM_LETTERS = range(4, 9)  # lengths of the stems tried beside whole words

# Words of the closed classes in English, French, German and Spanish.
TARGETS = frozenset(
    "you your you're u he she they him her them this that these those "
    "tu toi vous il elle ils elles ce cette ces "
    "du dich dir ihr sie er dieser diese dieses "
    "tú usted ustedes él ella ellos ellas este esta estos estas".split()
)
NEGATIONS = frozenset(
    "not no never isn't aren't wasn't don't doesn't didn't won't without "
    "ne pas jamais aucun sans nicht kein keine nie niemals ohne nunca jamás sin".split()
)
REPORTS = frozenset(
    "said says say wrote writes called calls quoted quote reported claims claimed "
    "dit écrit appelle sagte sagt schrieb nannte dijo dice escribió llamó".split()
)
THREATS = frozenset(
    "kill hurt destroy murder stab shoot strangle "
    "tuer détruire töten zerstören umbringen matar destruir".split()
)

# Classes of words, as bits of a word's code; an insult has its weight above them.
_TARGET, _NEGATION, _REPORT, _THREAT, _END, _WEIGHT = 1, 2, 4, 8, 16, 32
_SCALE = 256
_EDGE = b".,;:!?\"'()[]{}<>|*#-_"


class Transducer(NamedTuple):
    """Changes the weight of insults and threats in clauses with a word of the class ``on``."""

    on: int
    factor: float
    either_side: bool = False  # else only of those that follow the word


AIMED = Transducer(on=_TARGET, factor=2.0, either_side=True)
GRAMMAR = (AIMED, Transducer(on=_NEGATION, factor=0.25), Transducer(on=_REPORT, factor=0.5))
# The log odds of a threat; those of an insult are learned.
THREAT_WEIGHT = 4.0


def matched_weights(codes: np.ndarray, clause: np.ndarray) -> np.ndarray:
    """The weight of each word by its clause; ``clause`` has the first word of each."""
    sizes = np.diff(np.append(clause, len(codes)))

    def marked(machine: Transducer) -> np.ndarray:
        seen = np.append(0, np.cumsum((codes & machine.on) > 0))
        before = np.repeat(seen[clause], sizes)
        upto = np.repeat(seen[clause + sizes], sizes) if machine.either_side else seen[1:]
        return upto > before

    weights = (codes // _WEIGHT) / _SCALE
    threats = (codes & _THREAT > 0) & marked(AIMED)
    weights[threats] = np.maximum(weights[threats], THREAT_WEIGHT)
    for machine in GRAMMAR:
        weights[marked(machine)] *= machine.factor
    return weights


def stems(word: str) -> list[str]:
    """The word with an end mark and its beginnings, longest first."""
    return [word + "$", *(word[:n] for n in reversed(STEM_LETTERS) if n <= len(word))]


class Lexicon:
    """Codes of words, from the weights of insulting stems."""

    def __init__(self, weights: dict[str, float]):
        self._weights = weights
        self._memory = words.WordMemory(self._codes)

    def _codes(self, found: list[bytes]) -> list[list[int]]:
        return [[self.code(w)] for w in found]

    def code(self, raw: bytes) -> int:
        bare = raw.rstrip(_EDGE)
        code = _END if raw[len(bare) :].strip(b"-_'*#") else 0
        word = bare.lstrip(_EDGE).decode("utf-8", "ignore").lower()
        for bit, members in (
            (_TARGET, TARGETS),
            (_NEGATION, NEGATIONS),
            (_REPORT, REPORTS),
            (_THREAT, THREATS),
        ):
            if word in members:
                code |= bit
        weight = next((self._weights[s] for s in stems(word) if s in self._weights), 0.0)
        return code | int(weight * _SCALE) * _WEIGHT

    def features(self, texts: pa.Array) -> np.ndarray:
        """The weight of each text's matched clauses."""
        data, starts = words.text_bytes(texts)
        result = np.zeros(len(texts))
        for low, high in words.windows(data, starts, words.SPACED):
            begin, end = words.word_spans(data, starts, words.SPACED, low, high)
            if not len(begin):
                continue
            codes, _ = self._memory.values(data[low:high], begin, end)
            row = np.searchsorted(starts, begin + low, side="right") - 1
            ends = (codes[:-1] & _END > 0) | (row[1:] != row[:-1])
            ends |= _line_break(data[low:high], end[:-1], begin[1:])
            clause = np.append(0, np.flatnonzero(ends) + 1)
            weights = matched_weights(codes.astype(np.int64), clause)
            result += np.bincount(row, weights=weights, minlength=len(texts))
        return result


def _line_break(part: np.ndarray, end: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether a newline stands between neighbouring words."""
    breaks = np.concatenate([[0], np.cumsum(part == ord("\n"))])
    return breaks[begin] > breaks[end]


class Model(NamedTuple):
    """A lexicon of insulting stems and a logistic regression on the weight of clauses."""

    weights: dict[str, float]
    slope: float
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        at = np.log1p(features) * self.slope + self.base
        return 1 / (1 + np.exp(-np.clip(at, -500, 500)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, texts in slices(batch["text"]):
            toxic = batch["toxic"].slice(low, len(texts)).to_pylist()
            counts: dict[str, Counter] = defaultdict(Counter)
            for text, label in zip(texts.to_pylist(), toxic, strict=True):
                found = {w.strip(_EDGE.decode()) for w in text.lower().split()}
                counts["toxic" if label else "other"].update(
                    {s for w in found if w for s in stems(w)}
                )
            names = sorted(counts["toxic"].keys() | counts["other"].keys())
            yield pa.RecordBatch.from_pydict(
                {
                    "stem": names,
                    "toxic": [counts["toxic"][n] for n in names],
                    "other": [counts["other"][n] for n in names],
                }
            )


def _learn_stems(rows: DataFrame, toxic: int, other: int) -> dict[str, float]:
    """Stems that mark toxic texts beyond chance, with their log odds."""
    counts = rows.mapInArrow(_count_stems, "stem string, toxic bigint, other bigint")
    share = toxic / (toxic + other)
    both = F.col("toxic") + F.col("other")

    def part(count: str, expected: float):
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / both / expected))

    evidence = F.coalesce(part("toxic", share), F.lit(0.0)) + F.coalesce(
        part("other", 1 - share), F.lit(0.0)
    )
    # The evidence that one of about ten million stems would reach by chance.
    # Toxic texts are few, so a stem of half of them is as good as it gets.
    least = min(math.log(1e7), 0.15 * toxic * math.log(1 / share))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5) * (other / toxic))
    found = (
        counts.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") > F.col("other")) & (F.col("toxic") >= 3))
        .where(evidence >= least)
        .select("stem", odds.alias("weight"))
    )
    # A sampled toxic text has a bounded number of stems, and few are as telling.
    return {r["stem"]: r["weight"] for r in found.collect()}


def _fit(features: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression with a small penalty, by Newton's method."""
    x = np.column_stack([np.log1p(features), np.ones(len(features))])
    penalty = np.full(x.shape[1], 0.1)
    at = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - labels) + penalty * at
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        at -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def _featured(weights: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(weights)
        for batch in batches:
            for low, texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lexicon.features(texts)),
                        batch["toxic"].slice(low, len(texts)),
                    ],
                    names=["features", "toxic"],
                )

    return run


def learn(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """A model from the texts that ``labels`` (doc_id, toxic) marks with 0 or 1.

    At most about ``sample_rows`` labelled documents are used, chosen by a hash of
    doc_id.  Without toxic or without other texts the model finds nothing toxic.
    """
    work = Workspace(documents.sparkSession, "toxicity")
    labels = labels.where("toxic in (0, 1) and doc_id is not null")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    per_million = min(1_000_000, sample_rows * 1_000_000 // max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < per_million)
    rows = work.keep(
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .where("text is not null")
        .select("text", "toxic")
    )
    toxic, other = rows.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    if not toxic or not other:
        return Model({}, 0.0, -10.0)
    weights = _learn_stems(rows, toxic, other)
    sample = rows.mapInArrow(_featured(weights), "features double, toxic int").toArrow()
    return Model(weights, *_fit(sample["features"].to_numpy(), sample["toxic"].to_numpy()))


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the column toxicity, from 0 to 1, in place of any such column.

    A null or empty text has the score of a text without insults.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(shared.value.weights)
        for batch in batches:
            for low, texts in slices(batch["text"]):
                scores = shared.value.score(lexicon.features(texts))
                part = batch.slice(low, len(texts))
                place = part.schema.get_field_index("toxicity")
                yield part.set_column(place, "toxicity", pa.array(scores, pa.float64()))

    shared = documents.sparkSession.sparkContext.broadcast(model)
    scored = documents.withColumn("toxicity", F.lit(None).cast("double"))
    return scored.mapInArrow(run, scored.schema)


def held_out(folds: int = 5) -> Column:
    """Whether a doc_id is in the part of the rows that no label is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every document.

    Takes doc_id and text, and the labels doc_id and toxic.  Returns one row for
    each row: doc_id, held_out (the labels of a fifth of the rows aren't used),
    score and predicted (1 from a score of 0.5).
    """
    model = learn(documents, labels.where(~held_out()))
    scored = score_texts(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
