"""The interface between a strategy and its backtest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGNAL_COLUMNS = {"strategy": "string", "signal_date": "date", "ticker": "string", "signal": "int"}


def check_signals(signals: DataFrame, bars: DataFrame) -> DataFrame:
    """What is wrong with each signal: ``strategy, signal_date, ticker, problem, n``.

    ``null_signal``, ``bad_value`` (not -1, 0 or 1), ``conflict`` (different values for one
    date and ticker), ``unknown_ticker`` (no bar at all), ``no_trading_day`` (nothing was
    traded that day).  ``n`` counts the rows sent for that date and ticker.
    """
    key = ["strategy", "signal_date", "ticker"]
    sent = signals.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("signal").isNull()).alias("missing"),
                                     F.count_if(~F.col("signal").isin(-1, 0, 1)).alias("bad"),
                                     F.count_distinct("signal").alias("values"))
    tickers = bars.select("ticker").distinct().withColumn("known", F.lit(True))
    dates = bars.select(F.col("date").alias("signal_date")).distinct().withColumn("traded", F.lit(True))
    problems = F.array_compact(F.array(
        F.when(F.col("missing") > 0, "null_signal"), F.when(F.col("bad") > 0, "bad_value"), F.when(F.col("values") > 1, "conflict"),
        F.when(F.col("known").isNull(), "unknown_ticker"), F.when(F.col("traded").isNull(), "no_trading_day")))
    return (sent.join(tickers, "ticker", "left").join(dates, "signal_date", "left")
            .select(*key, F.explode(problems).alias("problem"), "n"))


def apply_strategy(name: str, strategy: Callable[[DataFrame], DataFrame], data: DataFrame, bars: DataFrame) -> DataFrame:
    """Run a strategy, ``data`` to ``signal_date, ticker, signal``, and return its signals ready to backtest.

    Signals without the right columns are refused, and so are those in which
    ``check_signals`` finds a problem.
    """
    found = strategy(data)
    missing = [column for column in SIGNAL_COLUMNS if column != "strategy" and column not in found.columns]
    if missing:
        raise ValueError(f"strategy {name} returns no column {', '.join(missing)}")
    signals = found.withColumn("strategy", F.lit(name)).select(*[F.col(c).cast(kind) for c, kind in SIGNAL_COLUMNS.items()])
    problem = check_signals(signals, bars).first()
    if problem:
        raise ValueError(f"strategy {name}: {problem.problem} for {problem.ticker} on {problem.signal_date}")
    return signals
