"""Language of web pages from their text, markup, address and host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash buckets of three-character sequences.
BUCKETS = 1 << 14
# Labelled texts per language that the text model is fitted on.
SAMPLE_TEXTS = 2000
# Sequences of a text count as at most so many independent ones.
EVIDENCE = 40
# Pseudo-counts with which a level of the address hierarchy leans on the one above.
PRIOR_WEIGHT = 5.0


def character_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of the three-byte sequences of a lower-cased text."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    return ((data[:-2] * 65599 + data[1:-1]) * 65599 + data[2:]) * np.uint32(2654435761) >> np.uint32(18)


def fit_text_model(labelled: DataFrame, sample: int = SAMPLE_TEXTS, seed: int = 1) -> tuple[list[str], np.ndarray]:
    """Languages and log-probabilities of character buckets in each, from ``labelled(text, lang)``.

    The model is fitted on about ``sample`` texts of each language, whatever the
    size of the table; its size depends on the number of languages only.
    """
    sizes = {lang: n for lang, n in labelled.where("lang is not null and text is not null").groupBy("lang").count().collect()}
    chosen = labelled.where("text is not null").sampleBy("lang", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang").text:
                counts = sum(np.bincount(character_buckets(t), minlength=BUCKETS) for t in texts)
                yield pd.DataFrame({"lang": lang, "bucket": np.arange(BUCKETS), "n": counts})[counts > 0]

    counts = (chosen.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    table = np.ones((len(languages), BUCKETS))
    table[[languages.index(x) for x in counts.lang], counts.bucket.astype(int)] += counts.n
    return languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_language(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Most probable language of each page, ``pages(page_id, url, html)``.

    Four kinds of evidence are multiplied: the likelihood of the visible text, how
    often pages of a language declare the language that the markup names, how often
    they have the address suffix, and the share of languages on the host.  The last
    three are counted over all pages by what their text alone suggests.  Host shares
    lean on those of the site, these on those of all pages, the more the fewer pages
    there are.

    Returns ``page_id``, ``lang``, ``probability``, ``text_lang`` (from the text
    alone), ``declared``, ``host`` and ``suffix``.  Missing text, markup or address
    adds no evidence; a page without any gets the most common language.  Without
    labelled texts ``lang`` is null.
    """
    languages, model = fit_text_model(labelled)
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    visible = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>", " "), r"(?s)<[^>]*>", " ")
    known = pages.select(
        "page_id", visible.alias("text"), host.alias("host"),
        F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z]+)""", 1)).alias("declared"))
    known = known.withColumns({"site": F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1),
                               "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1)})
    if not languages:
        return known.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), "declared", "host", "suffix")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame.pop("text"):
                buckets = character_buckets(text)
                rows.append(model[:, buckets].mean(axis=1) * min(len(buckets), EVIDENCE) if len(buckets)
                            else np.zeros(len(languages)))
            frame["likelihood"] = [row.astype(float) for row in rows]
            yield frame

    scored = known.mapInPandas(score, "page_id long, text string, host string, declared string, site string, suffix string,"
                                      " likelihood array<double>".replace(" text string,", ""))
    best = F.array_position("likelihood", F.array_max("likelihood")).cast("int")
    scored = scored.withColumn("guess", F.when(F.array_max("likelihood") < 0, best))

    def counted(key: str) -> DataFrame:
        """Pages by guessed language for each value of ``key``."""
        columns = [F.count_if(F.col("guess") == i + 1).cast("double") for i in range(len(languages))]
        return scored.where(F.col(key) != "").groupBy(key).agg(F.array(*columns).alias(f"{key}_counts"))

    whole = scored.agg(*(F.count_if(F.col("guess") == i + 1) for i in range(len(languages)))).first()
    overall = (np.array(whole, float) + 1) / (sum(whole) + len(languages))
    joined = scored
    for key in ("host", "site", "declared", "suffix"):
        joined = joined.join(counted(key), key, "left")
    posterior = []
    for i in range(len(languages)):
        def held(key: str, i: int = i):
            return F.coalesce(F.get(f"{key}_counts", F.lit(i)), F.lit(0.0))

        def size(key: str):
            return F.coalesce(F.aggregate(f"{key}_counts", F.lit(0.0), lambda a, b: a + b), F.lit(0.0))

        site = (held("site") + PRIOR_WEIGHT * overall[i]) / (size("site") + PRIOR_WEIGHT)
        prior = (held("host") + PRIOR_WEIGHT * site) / (size("host") + PRIOR_WEIGHT)
        total = float(whole[i] + 1)
        declared = F.when(F.col("declared") != "", F.log((held("declared") + 0.5) / total)).otherwise(0.0)
        suffix = F.when(F.col("suffix") != "", F.log((held("suffix") + 0.5) / total)).otherwise(0.0)
        posterior.append(F.get("likelihood", F.lit(i)) + F.log(prior) + declared + suffix)
    names = F.array(*map(F.lit, languages))
    fused = joined.withColumn("posterior", F.array(*posterior)).withColumn("top", F.array_max("posterior"))
    odds = F.aggregate(F.transform("posterior", lambda p: F.exp(p - F.col("top"))), F.lit(0.0), lambda a, b: a + b)
    return fused.select("page_id", F.get(names, F.array_position("posterior", F.col("top")).cast("int") - 1).alias("lang"),
                        (1 / odds).alias("probability"), F.get(names, F.col("guess") - 1).alias("text_lang"),
                        "declared", "host", "suffix")
