"""From raw documents to training sequences, one written table for each stage.

Run it with a folder that holds documents, labels and benchmark as Parquet tables:

    corpus_pipeline.run(spark, "s3a://bucket/corpus").write.parquet("s3a://bucket/packed")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import decontamination, line_dedup, minhash_dedup, packing, toxicity
from triplake.llm.tables import Workspace
from triplake.session import prepare

# A document that keeps less than this of its text after line removal is a copy.
LEAST_LEFT = 0.2
TOKENIZER = "byte_bpe_50k.json"  # in the folder that TOKENIZER_DIR names


def _wrapped(docs: DataFrame) -> DataFrame:
    """Whole rows in the column record, so that no name clashes with a stage's own."""
    record = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return docs.select("doc_id", "text", record.alias("record"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that aren't toxic, by a model of the labelled ones.

    The labels of a fifth of the documents stay unused, so that the model can be
    measured on them.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out())
    model = toxicity.learn(docs, labels)
    return toxicity.score_texts(_wrapped(docs), model).where("toxicity < 0.5").select("record.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which little is left go.

    Earlier lines have nearly all of such a text, and what remains are single short
    lines that nobody would want to train on.  The column n_chars, where there is
    one, follows the text.
    """
    clean = line_dedup.drop_repeated_lines(_wrapped(docs))
    left = F.length(F.trim("text")) > LEAST_LEFT * F.length("record.text")
    clean = clean.where((F.col("n_removed") == 0) | left)
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length("text").cast(kind)).otherwise(
            F.col("record.n_chars")
        )
    return clean.select(
        *(changed.get(c, F.col(f"record.`{c}`")).alias(c) for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs.

    The one with the smallest doc_id stays.  Of rows that repeat a doc_id and its
    text, one stays.
    """
    work = Workspace(spark, "near-duplicates")
    found = work.keep(
        minhash_dedup.near_duplicates(docs)
        .groupBy(F.col("doc_id").alias("id"), F.col("content").alias("digest"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
        .where("not kept or n > 1")
    )
    content = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed = _wrapped(docs).withColumn("content", content)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("digest"))
    single = keyed.join(found, same, "left_anti").select("record.*")
    repeated = found.where("kept")
    if repeated.isEmpty():
        return single
    one = keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "content"])
    return single.union(one.select("record.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of benchmark items.

    A passage has ten consecutive words.  Shorter items are phrases that any text may
    use; a document goes for them if they make up half of its words.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_passages(_wrapped(docs), benchmark)
    edges = F.col("hit_spans")
    long = F.exists(
        F.sequence(F.lit(0), F.greatest(F.size(edges) - 2, F.lit(0)), F.lit(2)),
        lambda i: F.get(edges, i + 1) - F.get(edges, i) >= decontamination.WINDOW_WORDS,
    )
    most = 2 * decontamination.hit_words() >= F.col("n_words")
    return found.where((F.size(edges) == 0) | ~(long | most)).select("record.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    work = Workspace(prepare(spark), "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
