"""News store maintenance and sentiment scoring as DataFrame jobs.

The store is keyed by ``(url, news_date, ticker)`` with a NULL url matching a
NULL url.  Every merge here is a single shuffle on that key; the store is
never collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.sources.news import STORE_COLUMNS, as_store_rows

ARTICLE_ID = ["url", "news_date", "ticker"]
# Topic words every search request adds after the instrument.
SEARCH_TOPICS = "(earnings OR profit OR dividend OR loan OR IPO)"


def merge_store(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union of the stored and the new rows, one row per article id, a stored row winning.

    Among several stored (or several new) rows of one id the row that has
    body text is preferred, then the smallest key and title, so reruns agree.
    """
    both = (stored.select(*STORE_COLUMNS).withColumn("_new", F.lit(1))
            .unionByName(new_rows.select(*STORE_COLUMNS).withColumn("_new", F.lit(2))))
    w = Window.partitionBy(*ARTICLE_ID).orderBy(
        "_new", F.col("news_txt").isNull(), F.col("key").asc_nulls_last(), F.col("title").asc_nulls_last(),
        F.col("news_txt").asc_nulls_last(), "language", "sourcecountry", "domain")
    return (both.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
            .select(*STORE_COLUMNS, (F.col("_new") == 2).alias("is_new")))


def append_news(stored: DataFrame, articles: DataFrame) -> DataFrame:
    """The whole new store after adding parsed ``articles``; ``is_new`` marks added rows."""
    return merge_store(stored, as_store_rows(articles))


def pending_articles(stored: DataFrame) -> DataFrame:
    """Stored articles still without body text (an empty text counts as present)
    that have a URL to fetch, one row per key."""
    return (stored.filter(F.col("news_txt").isNull() & F.col("url").isNotNull())
            .groupBy("key").agg(F.min("ticker").alias("ticker"), F.min("news_date").alias("news_date"),
                                F.min("url").alias("url")))


def merge_article_text(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Keyed update of ``news_txt`` from ``updates(key, news_txt)``; a NULL update never overwrites."""
    upd = updates.select("key", F.col("news_txt").alias("_upd")).filter(F.col("_upd").isNotNull())
    return (stored.join(upd, "key", "left")
            .withColumn("news_txt", F.coalesce("_upd", "news_txt")).select(*STORE_COLUMNS))


def fill_article_text(stored: DataFrame, texts: DataFrame) -> DataFrame:
    """Fill the bodies of pending articles from extracted page texts ``(url, body_text)``."""
    queue = pending_articles(stored)
    updates = queue.join(texts, "url").select("key", F.col("body_text").alias("news_txt"))
    return merge_article_text(stored, updates)


def combined_text(stored: DataFrame) -> DataFrame:
    """Title, plus a space and the body when the body is non-empty: the sentiment input."""
    body = F.col("news_txt")
    full = F.when(body.isNull() | (body == ""), F.col("title")).otherwise(F.concat(F.col("title"), F.lit(" "), body))
    return stored.select("key", "ticker", "news_date", "language", full.alias("full_text"))


def date_blocks(start: str, end: str, months: int = 3) -> Column:
    """Array of ``struct(block_start, block_end)`` timestamps covering ``[start, end]``."""
    first = F.trunc(F.lit(start).cast("date"), "month")
    last = F.lit(end).cast("date")
    starts = F.sequence(first, last, F.expr(f"INTERVAL {months} MONTHS"))
    return F.transform(starts, lambda s: F.struct(
        F.to_timestamp(s).alias("block_start"),
        (F.to_timestamp(F.least(F.date_sub(F.add_months(s, months), 1), last)) + F.expr("INTERVAL 86399 SECONDS"))
        .alias("block_end")))


def news_requests(tickers: DataFrame, start: str, end: str, months: int = 3) -> DataFrame:
    """One search request per ticker and date block, with query text and ``yyyyMMddHHmmss`` bounds."""
    fmt = "yyyyMMddHHmmss"
    return (tickers.select("ticker", F.explode(date_blocks(start, end, months)).alias("b"))
            .select("ticker", F.date_format("b.block_start", fmt).alias("date_from"),
                    F.date_format("b.block_end", fmt).alias("date_to"),
                    F.concat(F.lit("("), F.col("ticker"), F.lit(") " + SEARCH_TOPICS)).alias("query")))


def missing_replies(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requests without a usable reply, with the number and the latest time of their failed ones.

    A reply is usable when it is a JSON object with a list of articles, even an empty one.
    """
    articles = F.try_variant_get(F.try_parse_json("payload"), "$.articles", "variant")
    usable = F.coalesce(F.schema_of_variant(articles).startswith("ARRAY"), F.lit(False))
    keys = ["ticker", "date_from", "date_to"]
    replies = payloads.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.max("fetched_ts").alias("last_fetched_ts"),
                                          F.max(usable).alias("settled"))
    return (requests.join(replies, keys, "left").where("settled is not true")
            .select(*keys, "query", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_fetched_ts"))


# ---------------------------------------------------------------- sentiment

PROBS = T.StructType([T.StructField(n, T.DoubleType()) for n in ("positive", "negative", "neutral")])

# Word lists of the default scorer (lower case).  They stand in for a
# pretrained classifier where none is installed; a model can be plugged in
# through ``batch_model_scorer``.
POSITIVE_WORDS = {
    "en": ["growth", "profit", "profits", "gain", "gains", "rise", "rises", "record", "strong", "beat", "beats",
           "upgrade", "payout", "dividend", "dividends", "recommends", "outperform", "surge", "rally"],
    "ru": ["рост", "прибыль", "прибыли", "выручка", "дивиденды", "дивидендов", "выплату", "рекомендовал",
           "увеличение", "подъём", "рекорд", "повышение"],
}
NEGATIVE_WORDS = {
    "en": ["decline", "declines", "loss", "losses", "drop", "drops", "fall", "falls", "weak", "debt", "downgrade",
           "default", "cut", "cuts", "risk", "risks", "lawsuit", "sanctions"],
    "ru": ["снижение", "убыток", "убытки", "падение", "долг", "долга", "кредит", "риск", "риски", "санкции",
           "сокращение", "понижение"],
}


def lexicon_scorer(lang: str) -> Callable[[Column], Column]:
    """Word-list scorer: shares of positive, negative and other tokens of the text."""
    pos = F.array(*[F.lit(w) for w in POSITIVE_WORDS[lang]])
    neg = F.array(*[F.lit(w) for w in NEGATIVE_WORDS[lang]])

    def score(text: Column) -> Column:
        tokens = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")
        n = F.size(tokens).cast("double")
        p = F.size(F.filter(tokens, lambda t: F.array_contains(pos, t))).cast("double")
        q = F.size(F.filter(tokens, lambda t: F.array_contains(neg, t))).cast("double")
        return F.when(n > 0, F.struct((p / n).alias("positive"), (q / n).alias("negative"),
                                      ((n - p - q) / n).alias("neutral"))) \
            .otherwise(F.struct(F.lit(0.0).alias("positive"), F.lit(0.0).alias("negative"),
                                F.lit(1.0).alias("neutral")))
    return score


def batch_model_scorer(load: Callable, batch_size: int = 64) -> Callable[[Column], Column]:
    """Wrap a pretrained model as a scorer.

    ``load`` runs once in every Python worker and returns the model: a function from a NumPy
    array of texts to an ``(n, 3)`` array of logits in the order positive, negative, neutral.
    Texts reach it in batches of at most ``batch_size``; a softmax turns the logits into
    probabilities.  A missing text is scored as an empty one.
    """
    import numpy as np
    from pyspark.ml.functions import predict_batch_udf

    def make():
        model = load()

        def run(texts):
            logits = np.asarray(model(texts), dtype=float)
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            p = e / e.sum(axis=1, keepdims=True)
            return {"positive": p[:, 0], "negative": p[:, 1], "neutral": p[:, 2]}
        return run

    udf = predict_batch_udf(make, return_type=PROBS, batch_size=batch_size)
    return lambda text: udf(F.coalesce(text, F.lit("")))


def default_scorers() -> dict[str, Callable[[Column], Column]]:
    """English and Russian word-list scorers, keyed by language prefix."""
    return {"eng": lexicon_scorer("en"), "ru": lexicon_scorer("ru")}


def score_articles(texts: DataFrame, scorers: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Add ``probs`` (positive, negative, neutral) by routing each text to the
    scorer of its lower-cased language prefix; other languages get NULL."""
    scorers = scorers or default_scorers()
    lang = F.lower(F.col("language"))
    probs = F.lit(None).cast(PROBS)
    for prefix, scorer in reversed(list(scorers.items())):
        probs = F.when(lang.startswith(prefix), scorer(F.col("full_text"))).otherwise(probs)
    return texts.withColumn("probs", probs)


def sentiment_value(probs: Column, use_neutral_weight: bool = True) -> Column:
    """``(positive - negative) * (1 - neutral)`` clipped to [-1, 1]; missing parts count 0."""
    pos = F.coalesce(probs["positive"], F.lit(0.0))
    neg = F.coalesce(probs["negative"], F.lit(0.0))
    neu = F.coalesce(probs["neutral"], F.lit(0.0))
    raw = (pos - neg) * (1 - neu) if use_neutral_weight else pos - neg
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def daily_sentiment(scored: DataFrame) -> DataFrame:
    """Mean score per ticker and date, 4 decimals, with the number of scored articles."""
    value = sentiment_value(F.col("probs"))
    return (scored.filter(F.col("probs").isNotNull())
            .groupBy("ticker", "news_date")
            .agg(F.bround(F.avg(value), 4).alias("sentiment"), F.count(F.lit(1)).alias("articles")))
