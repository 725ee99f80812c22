"""Ordered per-series windows with pandas' full-window rule.

A rolling statistic over ``n`` rows is NULL unless all ``n`` values in the
frame are present.  All frames of one ``(partition, order)`` spec that appear
in a single ``select`` share one shuffle, one sort and one Window operator, so
feature builders put every column of a dependency layer into one projection.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

EPS = 1e-9


def series(key: str = "ticker", order: str = "date") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(key).orderBy(order)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Rows dealt by ``key`` into twice the shuffle partitions, for work that takes long on little data.

    Adaptive execution would join small partitions, and so leave such work to a few tasks.
    With the usual number of partitions, Spark would keep an earlier shuffle by ``key`` instead.
    """
    return df.repartition(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def trailing(n: int, key: str = "ticker", order: str = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series(key, order).rowsBetween(-(n - 1), 0)


def cumulative(key: str = "ticker", order: str = "date") -> WindowSpec:
    return series(key, order).rowsBetween(Window.unboundedPreceding, 0)


def full(agg: Column, x: Column, n: int, key: str = "ticker", order: str = "date") -> Column:
    """``agg`` over the trailing ``n`` rows, NULL unless all ``n`` values of ``x`` are non-null."""
    w = trailing(n, key, order)
    return F.when(F.count(x).over(w) == n, agg.over(w))


def rolling_mean(x: Column, n: int, **kw) -> Column:
    return full(F.avg(x), x, n, **kw)


def rolling_std(x: Column, n: int, **kw) -> Column:
    """Sample standard deviation over a full window."""
    return full(F.stddev_samp(x), x, n, **kw)


def rolling_pop_std(x: Column, n: int, **kw) -> Column:
    return full(F.stddev_pop(x), x, n, **kw)


def rolling_min(x: Column, n: int, **kw) -> Column:
    return full(F.min(x), x, n, **kw)


def rolling_max(x: Column, n: int, **kw) -> Column:
    return full(F.max(x), x, n, **kw)


def rolling_sum(x: Column, n: int, **kw) -> Column:
    return full(F.sum(x), x, n, **kw)


def rolling_skew(x: Column, n: int, **kw) -> Column:
    """Unbiased (adjusted Fisher-Pearson) sample skewness, as pandas' ``rolling().skew()``."""
    return full(F.skewness(x), x, n, **kw) * F.lit((n * (n - 1)) ** 0.5 / (n - 2))


def rolling_kurt(x: Column, n: int, **kw) -> Column:
    """Unbiased sample excess kurtosis, as pandas' ``rolling().kurt()``."""
    g2 = full(F.kurtosis(x), x, n, **kw)
    return (F.lit(n + 1) * g2 + 6) * F.lit((n - 1) / ((n - 2) * (n - 3)))


def rolling_zscore(x: Column, n: int, rel: float = 1e-12, **kw) -> Column:
    """``(x - mean) / (sample std + 1e-9)`` over a full window.

    A window whose values are all equal gives 0: its deviation is exactly zero,
    and rounding in the mean must not be blown up by the 1e-9 guard.
    """
    return zscore(x, rolling_mean(x, n, **kw), rolling_std(x, n, **kw), rel)


def zscore(x: Column, m: Column, sd: Column, rel: float = 1e-12) -> Column:
    return F.when(sd <= F.abs(m) * rel, F.lit(0.0)).otherwise((x - m) / (sd + EPS))


def trailing_name(column: str, statistic: str, n: int) -> str:
    """Column that holds a trailing statistic of another column once it was computed beforehand."""
    return f"_{column.lstrip('_')}_{statistic}_{n}"


_FRAMES = {"mean": rolling_mean, "std": rolling_std, "pop_std": rolling_pop_std, "min": rolling_min, "max": rolling_max, "sum": rolling_sum,
           "skew": rolling_skew, "kurt": rolling_kurt}


# Column with the trailing statistics that were computed beforehand.
HELD = "_trailing"


class Trailing:
    """Trailing statistics of a table's columns: those that it holds in ``HELD``, and window frames for the others."""

    def __init__(self, df: DataFrame):
        self.held = set(df.schema[HELD].dataType.names) if HELD in df.columns else set()

    def __call__(self, column: str, statistic: str, n: int, x: Column | Callable[[], Column] | None = None) -> Column:
        """``x`` is the value itself where the table has no such column, or makes the whole statistic."""
        name = trailing_name(column, statistic, n)
        if name in self.held:
            return F.col(f"{HELD}.{name}")
        return x() if callable(x) and not isinstance(x, Column) else _FRAMES[statistic](F.col(column) if x is None else x, n)


def lag(x: Column, k: int = 1, key: str = "ticker", order: str = "date") -> Column:
    return F.lag(x, k).over(series(key, order))


def safe_div(a: Column, b: Column) -> Column:
    """Division that yields NULL instead of failing on a zero denominator."""
    return F.try_divide(a, b)


def above(x: Column, bound: Column, rel: float = 1e-12) -> Column:
    """``x > bound`` that treats a difference within floating rounding as a tie
    (false), and a NULL side as false."""
    return F.coalesce(x - bound > F.abs(bound) * rel, F.lit(False))


def below(x: Column, bound: Column, rel: float = 1e-12) -> Column:
    """``x < bound`` with the same tie and NULL handling as :func:`above`."""
    return F.coalesce(bound - x > F.abs(bound) * rel, F.lit(False))


def nan_to_null(x: Column) -> Column:
    """NaN and +/-inf become NULL, so comparisons and ``greatest`` behave."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
