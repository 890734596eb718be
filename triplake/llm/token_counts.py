"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.minhash_dedup import slices
from triplake.llm.tokens import text_encoder

TOKEN_LIMIT = 2_048


def _count(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            for low, texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(low, len(texts)),
                        batch["n_bytes"].slice(low, len(texts)),
                        pa.array(encoder.counts(texts)),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    return run


def token_counts(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """The length of each text in tokens of the tokenizer file ``tokenizer``.

    Takes doc_id and text.  Returns one row for each row: doc_id, n_bytes (of the
    text in UTF-8), n_tokens and over_limit.  Begin, end and padding tokens aren't
    added; special strings inside a text count as the file has it.  A null text
    is empty and has no tokens.

    Tasks take texts a few megabytes at a time, and cut long ones where no token
    can run on, so neither many short texts nor one long one fills their memory.
    The file must be at the same path on every machine.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select(
            "doc_id",
            "text",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        )
        .mapInArrow(_count(tokenizer), f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
