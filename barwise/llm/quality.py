"""Quality rules: fixed checks of word counts and repeats, then a likelihood ratio against trusted text.

All of it is Spark expressions.  Array steps are kept in columns of their own:
a column used several times is computed once, while an array named inside a
lambda would be built again for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.storage import written

GAP = r"[\x20\x09-\x0D]+"
# Hash buckets of one- and two-word features.
BUCKETS = 1 << 14
# Features at the corpus rates that are added to the trusted ones: 32 for each bucket, but at most four times the corpus.
PRIOR, PRIOR_SHARE = 32 * BUCKETS, 4
# Trusted ids that may be sent to every executor: 16 MB.
SMALL_IDS = 1_000_000


def _tail(array: Column, skip: int) -> Column:
    return F.slice(array, skip + 1, F.greatest(F.size(array) - skip, F.lit(0)))


def with_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the input columns), ``text`` and its ``words``; null texts have none."""
    return (docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("words", F.array_remove(F.split("text", GAP), "")))


def _pair(first: str, second: str) -> str:
    """SQL hash of two neighbouring words from their own hashes; the last word of a text has no second one."""
    return f"xxhash64({first}, {second})"


def feature_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``weights``: by bucket, the log of its rate in trusted documents over its rate in all.

    ``trusted(doc_id)`` names the trusted documents.  Their counts are smoothed
    towards the rates of all documents, so what few trusted documents happen to lack
    says little, and without trusted documents every weight is 0.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("is_trusted", F.lit(1))
    if ids.limit(SMALL_IDS + 1).count() <= SMALL_IDS:
        ids = F.broadcast(ids)
    marked = docs.select("doc_id", "text").join(ids, "doc_id", "left").select("text", "is_trusted")
    # Exploded words are hashed and counted in generated code, which array functions are not.
    counts = (with_words(marked).withColumn("next_words", _tail(F.col("words"), 1))
              .select("row.is_trusted", F.inline(F.arrays_zip("words", "next_words")).alias("word", "next"))
              .selectExpr("is_trusted", "xxhash64(word) as a", "if(next is null, null, xxhash64(next)) as b")
              .selectExpr("is_trusted", f"explode(array(a, {_pair('a', 'b')})) as feature")
              .groupBy(F.expr(f"cast(feature & {BUCKETS - 1} as int)").alias("bucket"))
              .agg(F.count("*").alias("raw"), F.count("is_trusted").alias("target")))
    every = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
             .select("bucket", F.coalesce("raw", F.lit(0)).alias("raw"), F.coalesce("target", F.lit(0)).alias("target")))
    sums = (every.agg(F.sum("raw").alias("raws"), F.sum("target").alias("targets"))
            .withColumn("prior", F.least(F.lit(PRIOR), PRIOR_SHARE * F.col("raws"))))
    rate = F.col("raw") / F.col("raws")
    smoothed = (F.col("target") + F.col("prior") * rate) / (F.col("targets") + F.col("prior"))
    # No document has a feature of an empty bucket.
    weight = F.when(F.col("raw") > 0, F.log(smoothed / rate)).otherwise(0.0)
    return (every.crossJoin(F.broadcast(sums))
            .agg(F.array_sort(F.collect_list(F.struct("bucket", weight.alias("weight")))).alias("sorted"))
            .select(F.col("sorted.weight").alias("weights")))


# Hashes of words, of neighbouring words and of three-word windows.
HASHES = {
    "singles": "transform(words, w -> xxhash64(w))",
    "pairs": f"zip_with(singles, slice(singles, 2, greatest(size(singles) - 1, 0)), (a, b) -> {_pair('a', 'b')})",
    "grams": """zip_with(slice(pairs, 1, greatest(size(words) - 2, 0)), slice(singles, 3, greatest(size(words) - 2, 0)),
        (ab, c) -> xxhash64(ab, c))""",
    "features": "concat(singles, pairs)",
    "score": f"""aggregate(features, 0D, (total, feature) -> total + weights[feature & {BUCKETS - 1}])
        / greatest(size(features), 1)""",
}
# Each window becomes one number: its hash, with its position in the low bits (below ``width``, a power of two).
# Sorted, equal windows are neighbours; the last step adds up the words that repeated windows cover.
REPEATED_WORDS = {
    "width": "coalesce(shiftleft(1L, length(bin(size(grams)))), 1L)",
    "keys": "sort_array(transform(grams, (h, i) -> (h & (9223372036854775807L - width + 1L)) | i))",
    "next_keys": "slice(keys, 2, greatest(size(keys) - 1, 0))",
    "equal": "filter(arrays_zip(keys, next_keys), pair -> (pair.keys ^ pair.next_keys) < width)",
    "starts": """sort_array(transform(array_distinct(concat(equal.keys, equal.next_keys)), key -> key & (width - 1L)))""",
    "n_repeat_words": """aggregate(zip_with(starts, slice(starts, 2, greatest(size(starts) - 1, 0)),
        (a, b) -> least(3L, coalesce(b - a, 3L))), 0L, (total, covered) -> total + covered)""",
}
COUNTS = {
    "n_words": "cast(size(words) as long)",
    "word_chars": "cast(length(array_join(words, '')) as long)",
    "n_symbols": "cast(length(regexp_replace(text, '[^#*$%&|<>]+', '')) as long)",
    "n_dup_lines": "cast(size(lines) - size(array_distinct(lines)) as long)",
}


def quality_rules(docs: DataFrame, trusted: DataFrame, least_words: int = 50, repeat_percent: int = 50,
                  threshold: float = -0.05) -> DataFrame:
    """Judge every document by fixed rules and by its likeness to trusted text.

    The rules reject texts with fewer than ``least_words`` words and those with
    more than ``repeat_percent`` of their words in repeated three-word windows.
    The others need a mean log-likelihood ratio of their hashed one- and two-word
    features, trusted documents against all documents, of ``threshold`` or more.

    Returns ``row`` (a struct of the input columns), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``.  Null, empty and
    blank texts have no words and fail the rules.
    """
    judged = with_words(docs).crossJoin(F.broadcast(feature_weights(docs, trusted)))
    judged = judged.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    for name, rule in (HASHES | REPEATED_WORDS | COUNTS).items():
        judged = judged.withColumn(name, F.expr(rule))
    failed = ((F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words")))
    judged = (judged.withColumn("base_failed", failed)
              .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
              .select("row", *COUNTS, "n_repeat_words", "base_failed", "score", "kept"))
    # A filter on the verdict would be pushed down and repeat every array step many times over.
    return written(judged, "quality")
