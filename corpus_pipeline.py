"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.decontamination import find_contamination, is_contaminated
from barwise.llm.jaccard import drop_near_duplicates
from barwise.llm.packing import pack_documents
from barwise.llm.quality import quality_rules
from barwise.llm.queries import table, tokenizer_path, trusted_documents
from barwise.llm.repeats import remove_repeats
from barwise.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules(docs, trusted_documents(spark, sf_dir)).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that occur elsewhere; those with nothing left go."""
    left = (remove_repeats(docs, width=51, words=True).where("size(spans) = 0 or length(kept) > 0")
            .select("row.*", F.col("kept").cast("string").alias("text")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the benchmark."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated()).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their place in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", keep_unseen),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result and the next one reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
