"""Jobs that load and clean the bar panel and its lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import clean, series
from barwise.sources import market
from barwise.sources.tables import read_table


# ---------------------------------------------------------------- loaders

def bars(spark: SparkSession, root: str) -> DataFrame:
    """Main-board bar panel (``ticker, date, open, high, low, close, volume``)."""
    return market.load_daily_bars(read_table(spark, root, "daily_history"))


def splits(spark: SparkSession, root: str) -> DataFrame:
    return market.load_split_events(read_table(spark, root, "split_events"))


def rates(spark: SparkSession, root: str) -> DataFrame:
    return market.load_key_rates(read_table(spark, root, "key_rates"))


def deny_lists(spark: SparkSession, root: str) -> DataFrame:
    return market.load_deny_lists(read_table(spark, root, "deny_lists"))


def normalized(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, split-adjusted bars: the input of every feature job."""
    return clean.normalize_prices(bars(spark, root), splits(spark, root))


def load_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars(spark, root)


def load_key_rates(spark: SparkSession, root: str) -> DataFrame:
    return rates(spark, root)


def load_split_events(spark: SparkSession, root: str) -> DataFrame:
    return splits(spark, root)


def load_deny_lists(spark: SparkSession, root: str) -> DataFrame:
    return deny_lists(spark, root)


def listed_tickers(spark: SparkSession, root: str) -> DataFrame:
    return market.listed_tickers(read_table(spark, root, "instruments"))


def instrument_info(spark: SparkSession, root: str) -> DataFrame:
    return market.instrument_info(read_table(spark, root, "instruments"))


# ---------------------------------------------------------------- cleaning

def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return normalized(spark, root)


def enrich_bars_with_rate(spark: SparkSession, root: str) -> DataFrame:
    return clean.asof_rate(bars(spark, root), rates(spark, root))


def large_return_scan(spark: SparkSession, root: str, threshold: float = 0.99) -> DataFrame:
    return clean.large_returns(bars(spark, root), threshold)


def sigma_outliers(spark: SparkSession, root: str, k: float = 20.0) -> DataFrame:
    return clean.sigma_outliers(normalized(spark, root), k)


def split_candidates(spark: SparkSession, root: str, k: float = 20.0) -> DataFrame:
    panel = normalized(spark, root)
    return clean.split_candidates(panel, clean.sigma_outliers(panel, k))


def exclude_tickers(spark: SparkSession, root: str) -> DataFrame:
    names = market.deny_names(read_table(spark, root, "deny_lists"), "stock_exclude")
    return clean.exclude_tickers(normalized(spark, root), names)


def align_calendar(spark: SparkSession, root: str) -> DataFrame:
    return clean.align_calendar(normalized(spark, root))


def last_trading_dates(spark: SparkSession, root: str) -> DataFrame:
    return clean.last_trading_dates(bars(spark, root))


def panel_extent(spark: SparkSession, root: str) -> DataFrame:
    return clean.panel_extent(bars(spark, root))


def trailing_window(spark: SparkSession, root: str, days: int = 250) -> DataFrame:
    panel = normalized(spark, root)
    return clean.trailing_window(panel, clean.quarter_starts(panel), days)


def deny_list_check(spark: SparkSession, root: str) -> DataFrame:
    """Deny-list entries that match nothing: feature names absent from the
    feature table's columns and ticker names absent from the bar panel, each
    compared exactly as stored, so misspelt or mis-cased entries show up."""
    from barwise.plans.dataset import all_features, with_segment_features
    names = deny_lists(spark, root)
    table = with_segment_features(all_features(spark, root), normalized(spark, root))
    columns = spark.createDataFrame([(c,) for c in table.columns], "name string")
    tickers = bars(spark, root).select(F.col("ticker").alias("name")).distinct()
    features = names.filter(F.col("list_name") == "feature_exclude").join(columns, "name", "left_anti")
    stocks = names.filter(F.col("list_name") == "stock_exclude").join(tickers, "name", "left_anti")
    return features.unionByName(stocks).select("list_name", "name")


def price_swings(spark: SparkSession, root: str, size: float = 0.10) -> DataFrame:
    """Up and down swings of each ticker with size and length, to choose barriers and horizons."""
    return series.price_swings(normalized(spark, root), size)


def rolling_drawdown(spark: SparkSession, root: str, rows: int = 100) -> DataFrame:
    """Worst fall from a peak that a holder of each share saw within the last ``rows`` bars."""
    return series.rolling_drawdown(normalized(spark, root), rows)


# ---------------------------------------------------------------- DuckDB statements of the same results

BARS_SQL = """
SELECT DISTINCT secid AS ticker, CAST(try_strptime(tradedate, '%Y-%m-%d') AS DATE) AS date,
       open, high, low, close, CAST(volume AS DOUBLE) AS volume
FROM daily_history
WHERE boardid = 'TQBR' AND try_strptime(tradedate, '%Y-%m-%d') IS NOT NULL
"""

SPLITS_SQL = """
SELECT DISTINCT ticker, CAST(try_strptime(e.date, '%Y-%m-%d') AS DATE) AS date, e.ratio AS ratio
FROM (SELECT ticker, unnest(events) AS e FROM split_events)
WHERE try_strptime(e.date, '%Y-%m-%d') IS NOT NULL AND e.ratio > 0
"""

RATES_SQL = """
SELECT date, TRY_CAST(replace(regexp_replace(rate, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) AS cbr_rate
FROM (SELECT CAST(timezone('UTC', rate_ts) AS DATE) AS date, rate,
             row_number() OVER (PARTITION BY CAST(timezone('UTC', rate_ts) AS DATE) ORDER BY row_no) AS rn
      FROM key_rates)
WHERE rn = 1
"""


def _ffill(c: str) -> str:
    return (f"CASE WHEN date <= max(CASE WHEN {c} IS NOT NULL THEN date END) OVER (PARTITION BY ticker) "
            f"THEN last_value({c} IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS {c}")


NORMALIZED_SQL = f"""
WITH bars AS ({BARS_SQL}), splits AS ({SPLITS_SQL}),
filled AS (SELECT ticker, date, {', '.join(_ffill(c) for c in ['open', 'high', 'low', 'close', 'volume'])} FROM bars),
day_ratio AS (SELECT ticker, date, product(ratio) AS r FROM splits GROUP BY ALL),
factor AS (
  SELECT f.*, coalesce(product(d.r) OVER (PARTITION BY f.ticker ORDER BY f.date
         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS k
  FROM filled f LEFT JOIN day_ratio d USING (ticker, date))
SELECT ticker, date, open / k AS open, high / k AS high, low / k AS low, close / k AS close, volume * k AS volume
FROM factor
"""

LOAD_DAILY_BARS_SQL = BARS_SQL
LOAD_SPLIT_EVENTS_SQL = SPLITS_SQL
LOAD_KEY_RATES_SQL = RATES_SQL
NORMALIZE_PRICES_SQL = NORMALIZED_SQL
LOAD_DENY_LISTS_SQL = "SELECT DISTINCT list_name, name FROM deny_lists"

_MAIN_BOARD_ONLY = """
len(boards) = 1 AND boards[1].class_code = 'TQBR' AND boards[1].exchange = 'MOEX'
AND ticker IS NOT NULL AND ticker <> ''
"""
LISTED_TICKERS_SQL = f"SELECT DISTINCT ticker FROM instruments WHERE {_MAIN_BOARD_ONLY}"
INSTRUMENT_INFO_SQL = f"""
SELECT DISTINCT ticker, short_name, display_name, instrument_type, issuer_name, trading_currency,
       sub_type, business_sector, business_sector_id
FROM instruments WHERE {_MAIN_BOARD_ONLY}
"""

ENRICH_BARS_WITH_RATE_SQL = f"""
WITH bars AS ({BARS_SQL}), r AS (SELECT * FROM ({RATES_SQL}) WHERE cbr_rate IS NOT NULL)
SELECT b.*, coalesce(r.cbr_rate, -1.0) AS cbr_rate
FROM bars b ASOF LEFT JOIN r ON b.date >= r.date
"""

LARGE_RETURN_SCAN_SQL = f"""
WITH bars AS ({BARS_SQL}),
l AS (SELECT ticker, date, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close, close FROM bars)
SELECT ticker, date, prev_close, close, close / prev_close - 1 AS ret
FROM l WHERE close IS NOT NULL AND prev_close IS NOT NULL AND prev_close <> 0
  AND abs(close / prev_close - 1) > 0.99
"""

_SIGMA_CTE = f"""
n AS ({NORMALIZED_SQL}),
r AS (SELECT ticker, date, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret FROM n),
s AS (SELECT *, avg(ret) OVER (PARTITION BY ticker) AS m, stddev_samp(ret) OVER (PARTITION BY ticker) AS sd,
             count(ret) OVER (PARTITION BY ticker) AS cnt FROM r),
o AS (SELECT ticker, date, ret, (ret - m) / sd AS z FROM s WHERE cnt >= 2 AND sd > 0 AND abs(ret - m) > 20 * sd)
"""
SIGMA_OUTLIERS_SQL = f"WITH {_SIGMA_CTE} SELECT * FROM o"

SPLIT_CANDIDATES_SQL = f"""
WITH {_SIGMA_CTE},
cal AS (SELECT date AS event_date, lag(date) OVER (ORDER BY date) AS pre_event_date FROM (SELECT DISTINCT date FROM n)),
latest AS (SELECT ticker, max(date) AS event_date, arg_max(ret, date) AS ret FROM o GROUP BY ticker)
SELECT l.ticker, c.pre_event_date, l.event_date, printf('%.2f%%', l.ret * 100) AS change_pct
FROM latest l LEFT JOIN cal c USING (event_date)
"""

EXCLUDE_TICKERS_SQL = f"""
WITH n AS ({NORMALIZED_SQL})
SELECT * FROM n WHERE ticker NOT IN (SELECT name FROM deny_lists WHERE list_name = 'stock_exclude')
"""

ALIGN_CALENDAR_SQL = f"""
WITH n AS ({NORMALIZED_SQL})
SELECT d.date, t.ticker, n.close
FROM (SELECT DISTINCT date FROM n) d CROSS JOIN (SELECT DISTINCT ticker FROM n) t
LEFT JOIN n ON n.date = d.date AND n.ticker = t.ticker
"""

LAST_TRADING_DATES_SQL = f"""
WITH bars AS ({BARS_SQL}),
l AS (SELECT ticker, max(CASE WHEN close IS NOT NULL THEN date END) AS last_date FROM bars GROUP BY ticker)
SELECT ticker, last_date, last_date = (SELECT max(date) FROM bars) AS is_panel_end FROM l WHERE last_date IS NOT NULL
"""

PANEL_EXTENT_SQL = f"""
WITH bars AS ({BARS_SQL})
SELECT count(DISTINCT ticker) AS n_tickers, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM bars
"""

TRAILING_WINDOW_SQL = f"""
WITH n AS ({NORMALIZED_SQL}),
d AS (SELECT DISTINCT date FROM n),
a AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', (SELECT max(date) FROM d), INTERVAL 3 MONTH)) AS DATE) AS anchor),
e AS (SELECT DISTINCT (SELECT min(date) FROM d WHERE d.date >= a.anchor) AS end_date FROM a)
SELECT e.end_date, n.ticker, n.date, n.close
FROM e JOIN n ON n.date BETWEEN e.end_date - 249 AND e.end_date
WHERE e.end_date IS NOT NULL
"""
