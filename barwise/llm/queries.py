"""Named jobs of corpus preparation, each ``job(spark, root)`` over the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.chat import format_conversations, read_conversations
from barwise.llm.collocations import collocations
from barwise.llm.decontamination import find_contamination, is_contaminated
from barwise.llm.jaccard import jaccard_groups
from barwise.llm.language import identify_language
from barwise.llm.licenses import scan_licenses
from barwise.llm.packing import pack_documents
from barwise.llm.periodic import find_runs
from barwise.llm.quality import quality_rules
from barwise.llm.repeats import remove_repeats
from barwise.llm.rollups import changes, commit, count_tokens, totals
from barwise.llm.sequences import token_sequences
from barwise.llm.sharding import shuffle_into_shards
from barwise.session import fresh_state_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that people rated as good."""
    return table(spark, root, "labels").where("quality = 1")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_groups(table(spark, root, "documents")).drop("set_key")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page."""
    return identify_language(table(spark, root, "pages"), table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repeats and the verdict of the quality rules for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_rules(docs, trusted_documents(spark, root)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "score", "kept")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat 13-word passages of the benchmark."""
    found = find_contamination(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_path()).drop("ids", "id_bytes")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return remove_repeats(docs).select("row.doc_id", "n_bytes", removed.alias("n_removed"),
                                       F.size("spans").cast("long").alias("n_spans"),
                                       F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
                                       F.col("kept").cast("string").alias("text"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return token_sequences(table(spark, root, "documents"), tokenizer_path())


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and documents by source and language, from a ledger that starts with this table."""
    ledger = fresh_state_dir(spark, "token-ledger")
    counts = count_tokens(table(spark, root, "documents"), tokenizer_path(), "byte_bpe_50k")
    commit(changes(inserted=counts), ledger, "initial")
    return totals(spark, ledger)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    found = scan_licenses(table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places.word").cast("long").alias("first_word"),
                        F.array_max("places.word").cast("long").alias("last_word"),
                        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union("places.label", "statements")), ",").alias("labels"),
                        "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into 40 shards with equal row counts."""
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(table(spark, root, "documents"), 40).select(
        "row.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def collapsed_loops(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the longest one, and digests of all runs and of what is left."""
    longest = F.get(F.expr("""array_sort(runs, (a, b) -> case when a.length <> b.length then cast(sign(b.length - a.length) as int)
        when a.start <> b.start then cast(sign(a.start - b.start) as int) else cast(sign(a.period - b.period) as int) end)"""), F.lit(0))
    lines = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (find_runs(docs).withColumn("longest", longest)
            .select("row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def chat_texts(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of what a model learns from it, read back from the formatted text."""
    said = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = F.array_join("learned_texts", "")
    return read_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(table(spark, root, "documents").select("lang", "text"))
