"""Backtest report files: typed reading of landed (metric, value) rows and
writing a strategy's statistics back in the same layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_double(value: Column) -> Column:
    """Report text to double: 'nan' and unparseable text give NULL, 'inf' gives infinity."""
    text = F.lower(F.trim(value))
    return (F.when(text.isin("nan", "-nan", "+nan"), F.lit(None).cast("double"))
            .when(text.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
            .when(text.isin("-inf", "-infinity"), F.lit(float("-inf")))
            .otherwise(F.trim(value).try_cast("double")))


def typed_reports(rows: DataFrame) -> DataFrame:
    """One row per report file: strategy name, total return, Sharpe, max drawdown
    and the period in whole days (NULL for NaT)."""
    once = rows.dropDuplicates(["report_file", "line_no"])

    def metric(name: str) -> Column:
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    wide = once.groupBy("report_file").agg(
        metric("Total Return [%]").alias("tr"), metric("Sharpe Ratio").alias("sh"),
        metric("Max Drawdown [%]").alias("md"), metric("Period").alias("pd"))
    days = F.regexp_extract(F.col("pd"), r"^\s*(-?[0-9]+) days", 1)
    return wide.select(
        F.regexp_replace("report_file", r"\.csv$", "").alias("strategy"),
        to_double(F.col("tr")).alias("total_return"),
        to_double(F.col("sh")).alias("sharpe"),
        to_double(F.col("md")).alias("max_drawdown"),
        F.when(days != "", days.try_cast("int")).alias("period_days"),
    )


def best_reports(typed: DataFrame, k: int = 3) -> DataFrame:
    """Rank strategies by total return (descending, NULLs last, ties by name); keep the top ``k``.

    The ranking runs over one row per report file, so its single ordered window is small.
    """
    rank = F.row_number().over(Window.orderBy(F.col("total_return").desc_nulls_last(), F.col("strategy")))
    return typed.select(rank.cast("int").alias("rank"), "strategy", "total_return", "sharpe", "max_drawdown",
                        "period_days").filter(F.col("rank") <= k)


def metric_rows(stats: DataFrame, key: str = "strategy") -> DataFrame:
    """Wide statistics (one row per ``key``) as ``(key, metric, value)`` text rows."""
    metrics = [c for c in stats.columns if c != key]
    as_text = stats.select(key, *[F.col(f"`{m}`").cast("string").alias(m) for m in metrics])
    return as_text.unpivot([key], metrics, "metric", "value")


def write_reports(rows: DataFrame, path: str, key: str = "strategy") -> None:
    """One CSV per ``key`` value (a folder per strategy) with header ``metric,value``."""
    rows.repartition(key).write.mode("errorifexists").option("header", True).partitionBy(key).csv(path)
