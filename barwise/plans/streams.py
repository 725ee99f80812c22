"""Streaming jobs run to completion over the landed feed.

Each job streams the landed table with ``trigger(availableNow=True)`` into a
fresh folder under the shared checkpoint root, waits for the stream to drain
and returns the resulting table, so its final state can be compared with the
batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import quotes as qt
from barwise.plans import panel
from barwise.plans.news import APPEND_NEWS_SQL
from barwise.session import fresh_state_dir
from barwise.sources.tables import read_table, table_path
from barwise.streaming import news as sn
from barwise.streaming import quotes as sq


def stream_quotes(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_state_dir(spark, "stream_quotes")
    q = sq.start_clean_quotes(sq.quote_stream(spark, table_path(root, "quotes")), panel.listed_tickers(spark, root),
                              f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return sq.read_clean_quotes(spark, f"{base}/table")


def stream_last_prices(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_state_dir(spark, "stream_last_prices")
    q = sq.start_last_prices(sq.quote_stream(spark, table_path(root, "quotes")), f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return sq.read_last_prices(spark, f"{base}/table")


def stream_candles(spark: SparkSession, root: str, frame: str = "1m", lateness_seconds: int = 600) -> DataFrame:
    base = fresh_state_dir(spark, "stream_candles")
    q = sq.start_candles(sq.quote_stream(spark, table_path(root, "quotes")), f"{base}/state", f"{base}/checkpoint",
                         frame, lateness_seconds)
    q.awaitTermination()
    return sq.read_candles(spark, f"{base}/state", frame)


def stream_news(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_state_dir(spark, "stream_news")
    q = sn.start_news(sn.payload_stream(spark, table_path(root, "news_payloads")),
                      read_table(spark, root, "news_store"), f"{base}/added", f"{base}/checkpoint")
    q.awaitTermination()
    return sn.read_store(read_table(spark, root, "news_store"), f"{base}/added")


def batch_candles(spark: SparkSession, root: str, frame: str = "1m", start=None, end=None) -> DataFrame:
    return qt.batch_candles(read_table(spark, root, "quotes"), frame, start, end)


def spread_quotes(spark: SparkSession, root: str, spread: float = 0.001, commission: float = 0.0004,
                  quantity: float = 1.0) -> DataFrame:
    """Paper market-making quotes around the latest price of every ticker."""
    return qt.spread_quotes(qt.last_prices(read_table(spark, root, "quotes")), spread, commission, quantity)


# ---------------------------------------------------------------- DuckDB statements of the same results


def _first(where: str) -> str:
    return f"""
SELECT * FROM quotes WHERE {where}
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_ts, ticker, class_code, last, volume, ts) = 1
"""


_FIRST = _first("ticker <> '' AND last IS NOT NULL")

STREAM_QUOTES_SQL = f"""
SELECT seq, ticker, last, volume, ts, received_ts
FROM ({_first(f"class_code = 'TQBR' AND ticker IN ({panel.LISTED_TICKERS_SQL})")}) q
"""

STREAM_LAST_PRICES_SQL = """
SELECT ticker, last, ts, seq FROM quotes WHERE ticker <> '' AND last IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC) = 1
"""


def candles_sql(seconds: int = 60, source: str = "p") -> str:
    return f"""
SELECT ticker, make_timestamp(floor(epoch_us(ts) / {seconds * 1_000_000})::BIGINT * {seconds * 1_000_000}) AS window_start,
       arg_min(last, (ts, seq)) AS open, max(last) AS high, min(last) AS low, arg_max(last, (ts, seq)) AS close,
       sum(coalesce(volume, 0)) AS volume, count(*) AS n
FROM {source} GROUP BY ALL
"""


BATCH_CANDLES_SQL = f"""
WITH p AS ({_FIRST})
{candles_sql()}
"""

STREAM_CANDLES_SQL = f"""
WITH f AS ({_FIRST}),
s AS (SELECT *, max(ts) OVER (ORDER BY received_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM f),
p AS (SELECT * FROM s WHERE seen IS NULL OR epoch_us(seen) - 600000000 < floor(epoch_us(ts) / 60000000)::BIGINT * 60000000 + 60000000)
{candles_sql()}
"""

SPREAD_QUOTES_SQL = f"""
WITH l AS ({STREAM_LAST_PRICES_SQL}),
b AS (SELECT ticker, last, round(last * (1 - 0.001), 2) AS buy, round(last * (1 + 0.001), 2) AS sell FROM l)
SELECT ticker, last, buy, sell, round(sell - buy, 3) AS gross, round(0.0004 * (buy + sell), 3) AS fee,
       round((sell - buy) - 0.0004 * (buy + sell), 3) AS net FROM b
"""

# The stream's final store equals one batch append of every reply.
STREAM_NEWS_SQL = APPEND_NEWS_SQL
