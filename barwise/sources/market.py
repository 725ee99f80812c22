"""Typed market tables built from the landed exports.

Each function takes the landed DataFrame (as read by
:func:`barwise.sources.tables.read_table`) and returns a typed table with a
unique key.  All work is per-row projection, filtering and distinct/aggregate,
so it parallelises over any number of files and executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN_BOARD = "TQBR"
MAIN_EXCHANGE = "MOEX"


def parse_date(col, fmt: str = "yyyy-MM-dd"):
    """String to DATE; text that does not parse gives NULL instead of failing the job."""
    return F.to_date(F.try_to_timestamp(col, F.lit(fmt)))


def load_daily_bars(history: DataFrame, board: str = MAIN_BOARD) -> DataFrame:
    """One typed bar per (ticker, date) on the main board.

    Exact repeats from overlapping export pages collapse to one row; a bar whose
    date does not parse is dropped.  Prices are copied as they are (a no-trade
    day keeps NULL prices), volume becomes a double because split adjustment
    makes it fractional later.  The dedup is a hash aggregate on the key, so it
    runs map-side first and shuffles only distinct keys.
    """
    bars = history.filter(F.col("boardid") == F.lit(board)).select(
        F.col("secid").alias("ticker"),
        parse_date(F.col("tradedate")).alias("date"),
        "open", "high", "low", "close",
        F.col("volume").cast("double").alias("volume"),
    ).filter(F.col("date").isNotNull())
    return bars.dropDuplicates(["ticker", "date"])


def load_key_rates(rates: DataFrame) -> DataFrame:
    """One policy rate per UTC calendar date; the sheet's upper row wins.

    The rate text is trimmed and a decimal comma read as a point; anything that
    is then not a number (a dash, an empty cell) becomes NULL.  The winning row
    is chosen before parsing, so an unusable upper row still hides a lower one.
    """
    dated = rates.select(
        F.to_date(F.col("rate_ts")).alias("date"),
        "row_no",
        F.regexp_replace(F.regexp_replace(F.col("rate"), r"^\s+|\s+$", ""), ",", ".").alias("rate_text"),
    )
    top = dated.groupBy("date").agg(F.min_by("rate_text", "row_no").alias("rate_text"))
    return top.select("date", F.expr("try_cast(rate_text AS DOUBLE)").alias("cbr_rate"))


def load_split_events(split_map: DataFrame) -> DataFrame:
    """Flatten the ticker -> [{date, ratio}] map to one row per valid action.

    Elements with a missing or unparseable date, or a missing or non-positive
    ratio, are dropped; identical elements of one ticker count once.
    """
    events = split_map.select("ticker", F.explode("events").alias("e")).select(
        "ticker",
        parse_date(F.col("e.date")).alias("date"),
        F.col("e.ratio").alias("ratio"),
    )
    return events.filter(F.col("date").isNotNull() & (F.col("ratio") > 0)).distinct()


def load_deny_lists(lists: DataFrame) -> DataFrame:
    """Distinct (list_name, name) pairs; names are kept exactly as stored."""
    return lists.select("list_name", "name").distinct()


def deny_names(lists: DataFrame, list_name: str) -> DataFrame:
    """Names of one deny list as a one-column table ``name``."""
    return load_deny_lists(lists).filter(F.col("list_name") == list_name).select("name")


def _on_main_board_only(instruments: DataFrame, board: str, exchange: str) -> DataFrame:
    only = F.try_element_at(F.col("boards"), F.lit(1))
    qualifies = (
        (F.size("boards") == 1)
        & (only["class_code"] == F.lit(board))
        & (only["exchange"] == F.lit(exchange))
        & F.col("ticker").isNotNull()
        & (F.col("ticker") != "")
    )
    return instruments.filter(F.coalesce(qualifies, F.lit(False)))


def listed_tickers(instruments: DataFrame, board: str = MAIN_BOARD, exchange: str = MAIN_EXCHANGE) -> DataFrame:
    """Distinct non-empty tickers whose board list is exactly the main board."""
    return _on_main_board_only(instruments, board, exchange).select("ticker").distinct()


INSTRUMENT_FIELDS = [
    "ticker", "short_name", "display_name", "instrument_type", "issuer_name",
    "trading_currency", "sub_type", "business_sector", "business_sector_id",
]


def instrument_info(instruments: DataFrame, board: str = MAIN_BOARD, exchange: str = MAIN_EXCHANGE) -> DataFrame:
    """Descriptive fields of main-board listings, a listing returned twice counted once."""
    return _on_main_board_only(instruments, board, exchange).select(*INSTRUMENT_FIELDS).distinct()
