"""Quote-feed operators: deduplication, candles, event-time lateness and paper spreads.

All of them are plain aggregations keyed by ``seq`` or ``(ticker, window)``,
so the one ticker that carries a large share of the feed is absorbed by
map-side partial aggregation rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candle frames in seconds; windows are aligned to the UTC epoch.
FRAMES = {
    "1m": 60, "5m": 300, "15m": 900, "30m": 1800, "1h": 3600, "4h": 14400, "1d": 86400,
}
CANDLE_COLUMNS = ["ticker", "window_start", "open", "high", "low", "close", "volume", "n"]


def frame_seconds(frame: str | int) -> int:
    if isinstance(frame, int):
        return frame
    if frame not in FRAMES:
        raise ValueError(f"unknown candle frame {frame!r}; expected one of {sorted(FRAMES)}")
    return FRAMES[frame]


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def first_delivery(quotes: DataFrame) -> DataFrame:
    """One row per ``seq``: of redelivered copies, the one received first."""
    cols = [c for c in quotes.columns if c not in ("seq", "received_ts")]
    picked = F.min_by(F.struct(*cols), F.struct("received_ts", *cols))
    return (quotes.groupBy("seq")
            .agg(picked.alias("q"), F.min("received_ts").alias("received_ts"))
            .select("seq", *[F.col(f"q.{c}").alias(c) for c in cols], "received_ts")
            .select(*quotes.columns))


def priced(quotes: DataFrame) -> DataFrame:
    """Quotes that can form a candle: a non-empty ticker and a price."""
    return quotes.filter((F.col("ticker") != "") & F.col("last").isNotNull())


def candle_partials(quotes: DataFrame, seconds: int) -> DataFrame:
    """Mergeable candle state per ``(ticker, window_start)``: the first and last
    quote by ``(ts, seq)``, extremes, volume (NULL as 0) and count."""
    order = F.struct("ts", "seq")
    return (quotes.withColumn("window_start", window_start(F.col("ts"), seconds))
            .groupBy("ticker", "window_start")
            .agg(F.min(order).alias("first_key"), F.min_by("last", order).alias("open"),
                 F.max("last").alias("high"), F.min("last").alias("low"),
                 F.max(order).alias("last_key"), F.max_by("last", order).alias("close"),
                 F.sum(F.coalesce(F.col("volume"), F.lit(0))).alias("volume"), F.count(F.lit(1)).alias("n")))


def merge_partials(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two sets of candle partials (e.g. stored open windows and a new batch)."""
    both = a.unionByName(b)
    return (both.groupBy("ticker", "window_start")
            .agg(F.min("first_key").alias("first_key"), F.min_by("open", "first_key").alias("open"),
                 F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max("last_key").alias("last_key"), F.max_by("close", "last_key").alias("close"),
                 F.sum("volume").alias("volume"), F.sum("n").alias("n")))


def finish_candles(partials: DataFrame) -> DataFrame:
    return partials.select(*CANDLE_COLUMNS)


def batch_candles(quotes: DataFrame, frame: str | int = "1m", start=None, end=None) -> DataFrame:
    """OHLCV candles from all quotes; ``start`` inclusive, ``end`` exclusive on ts.

    Quotes without a ticker or price are skipped; of the rest, redeliveries
    count once (the first delivery of a ``seq``)."""
    q = quotes
    if start is not None:
        q = q.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        q = q.filter(F.col("ts") < F.lit(end).cast("timestamp"))
    q = first_delivery(priced(q))
    return finish_candles(candle_partials(q, frame_seconds(frame)))


def daily_bar_candles(bars: DataFrame, frame: str = "week") -> DataFrame:
    """Weekly or monthly candles rolled up from daily bars (``ticker, date, OHLCV``)."""
    unit = {"week": "week", "month": "month"}[frame]
    order = F.col("date")
    b = bars.filter(F.col("close").isNotNull())
    return (b.withColumn("window_start", F.date_trunc(unit, order.cast("timestamp")))
            .groupBy("ticker", "window_start")
            .agg(F.min_by("open", order).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", order).alias("close"), F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("n")))


def late_quotes(quotes: DataFrame, seconds: int, lateness_seconds: int, prior_max_ts=None,
                bucket_seconds: int = 1) -> DataFrame:
    """Flag ``late``: a quote arriving (in ``received_ts, seq`` order) when the highest
    ``ts`` of every earlier arrival, minus ``lateness``, is at or past its window end.

    The running maximum over arrival order is a prefix scan done in two
    distributed passes: per-bucket maxima of arrival time buckets, a running
    maximum over the (small) bucket table, then a running maximum inside each
    bucket.  ``prior_max_ts`` carries the maximum of earlier micro-batches.
    """
    bucket = F.floor(F.unix_micros("received_ts") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    q = quotes.withColumn("_bucket", bucket)
    per_bucket = q.groupBy("_bucket").agg(F.max("ts").alias("_bmax"))
    before = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    inside = Window.partitionBy("_bucket").orderBy("received_ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.col("_prev"), F.max("ts").over(inside))
    if prior_max_ts is not None:
        seen = F.greatest(seen, F.lit(prior_max_ts).cast("timestamp"))
    end_us = F.unix_micros(window_start(F.col("ts"), seconds)) + F.lit(seconds * 1_000_000)
    wm_us = F.unix_micros(seen) - F.lit(lateness_seconds * 1_000_000)
    return (q.join(F.broadcast(before), "_bucket")
            .withColumn("late", F.coalesce(wm_us >= end_us, F.lit(False)))
            .drop("_bucket", "_prev"))


def event_time_candles(quotes: DataFrame, frame: str | int = "1m", lateness_seconds: int = 600) -> DataFrame:
    """Candles of the quote stream's final state computed in one batch: first
    deliveries only, late quotes dropped, every window closed."""
    seconds = frame_seconds(frame)
    q = first_delivery(priced(quotes))
    on_time = late_quotes(q, seconds, lateness_seconds).filter(~F.col("late"))
    return finish_candles(candle_partials(on_time, seconds))


def last_prices(quotes: DataFrame) -> DataFrame:
    """Latest known price per non-empty ticker by ``(ts, seq)``; arrival order does not matter."""
    order = F.struct("ts", "seq")
    return (priced(quotes).groupBy("ticker")
            .agg(F.max_by("last", order).alias("last"), F.max(order).alias("k"))
            .select("ticker", "last", F.col("k.ts").alias("ts"), F.col("k.seq").alias("seq")))


def spread_quotes(prices: DataFrame, spread: float = 0.001, commission: float = 0.0004,
                  quantity: float = 1.0) -> DataFrame:
    """Paper market-making around each last price: buy and sell 2 dp, gross, fee and net 3 dp."""
    buy = F.round(F.col("last") * F.lit(1 - spread), 2)
    sell = F.round(F.col("last") * F.lit(1 + spread), 2)
    return (prices.select("ticker", "last", buy.alias("buy"), sell.alias("sell"))
            .withColumn("gross", F.round((F.col("sell") - F.col("buy")) * F.lit(quantity), 3))
            .withColumn("fee", F.round(F.lit(commission) * (F.col("buy") + F.col("sell")) * F.lit(quantity), 3))
            .withColumn("net", F.round((F.col("sell") - F.col("buy")) * F.lit(quantity)
                                       - F.lit(commission) * (F.col("buy") + F.col("sell")) * F.lit(quantity), 3)))
