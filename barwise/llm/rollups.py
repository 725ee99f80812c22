"""Token totals kept up to date by signed changes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.tokens import encoder

KEYS = ["source", "lang", "tokenizer"]
LEDGER = "batch_id string, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Tokens of each document: ``doc_id``, ``source``, ``lang``, ``tokenizer`` (its version) and ``tokens``.

    Null and empty texts have no tokens but are documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [len(encoder(tokenizer)(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(counts, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
            .mapInArrow(count, "doc_id long, source string, lang string, tokens long")
            .withColumn("tokenizer", F.lit(version)))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed changes of the totals; a revised count is its old row deleted and its new row inserted."""
    signed = [rows.select(*KEYS, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens"))
              for rows, sign in ((inserted, 1), (deleted, -1)) if rows is not None]
    every = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    return every.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(delta: DataFrame, ledger: str, batch_id: str) -> None:
    """Append one batch of changes to the ledger folder.

    A batch that is committed again, after a crash or by a retry, adds rows that
    ``totals`` reads once.
    """
    delta.select(F.lit(batch_id).alias("batch_id"), *KEYS, "documents", "tokens").write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches."""
    rows = spark.read.schema(LEDGER).parquet(ledger).dropDuplicates(["batch_id", *KEYS])
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
