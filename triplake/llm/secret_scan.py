"""Secrets in every version of every file, each distinct content scanned once.

Contents are addressed by their SHA-256.  A ledger holds the findings of each
pair of content and rule version that was ever scanned, also when there were
none.  A run scans the pairs that the ledger lacks, adds them, and joins the
findings back to all paths that hold the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.tables import Workspace

# Raise this with every change to RULES; contents are then scanned anew.
RULE_VERSION = 1

# In the order in which findings of one place are listed: the kind, its pattern,
# the group whose length counts, and the least length.
RULES = (
    (
        "assign",
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)"
        ),
        1,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)

FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"
LEDGER_SCHEMA = f"blob binary, rule_version int, findings {FINDINGS}"
_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each secret, by start and then in the order of RULES."""
    found = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text.as_py())]
            for text in batch["text"]
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch["blob"],
                pa.array([RULE_VERSION] * batch.num_rows, pa.int32()),
                pa.array(findings, pa.list_(_FINDING)),
            ],
            names=["blob", "rule_version", "findings"],
        )


def addressed(versions: DataFrame) -> DataFrame:
    """``versions`` with the column blob: the SHA-256 of text (null: of an empty text)."""
    text = F.coalesce("text", F.lit(""))
    return versions.withColumns(
        {"text": text, "blob": F.unhex(F.sha2(text.cast("binary"), 256))}
    )


def scan_unseen(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for the contents of ``versions`` that ``ledger`` lacks.

    ``versions`` needs the column text; ``ledger`` has LEDGER_SCHEMA and may be
    empty.  Findings of older rule versions don't count as seen.
    """
    seen = ledger.where(F.col("rule_version") == RULE_VERSION).select("blob")
    unseen = (
        addressed(versions.select("text")).dropDuplicates(["blob"]).join(seen, "blob", "left_anti")
    )
    return unseen.select("blob", "text").mapInArrow(_scan, LEDGER_SCHEMA)


def secrets_by_document(
    documents: DataFrame, ledger: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """The secrets in every document, and what a run adds to the ledger.

    Takes doc_id and text.  The first result has one row for each row: doc_id, blob,
    findings (kind, start and end of each, in code points, the end exclusive).  A null
    text is empty.  Rows with one text share its findings.

    What ``ledger`` has isn't scanned again.  The second result holds the contents
    that were new; append it to the ledger and pass that with the next version.
    """
    spark = documents.sparkSession
    work = Workspace(spark, "secrets")
    if ledger is None:
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    added = work.keep(scan_unseen(documents, ledger))
    known = ledger.where(F.col("rule_version") == RULE_VERSION).union(added)
    paths = addressed(documents.select("doc_id", "text")).select("doc_id", "blob")
    found = paths.join(known.drop("rule_version"), "blob").select("doc_id", "blob", "findings")
    return found, added


def secret_digest(documents: DataFrame) -> DataFrame:
    """Counts of secrets by kind and their places, as text and as a digest."""
    found, _ = secrets_by_document(documents)
    places = F.concat_ws(
        ",", F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    )
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind, *_ in RULES
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(places.cast("binary"), 256).alias("base_sha256"),
        places.alias("spans"),
    )
