"""Summary statistics for browsing features: per-key stats, describe tables,
equal-width histograms and Gaussian kernel densities.

All of them aggregate with partial (map-side) combination, so a shuffle moves
one small state per partition and group rather than the rows.  Global
parameters such as a histogram's range or a density's bandwidth are computed
once as scalar subqueries and inlined into the per-row expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATS = ("n", "min", "max", "mean", "median", "std", "skew")


def _finite(col: str):
    x = F.col(col)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def unbiased_skew(x) -> "F.Column":
    """Adjusted Fisher-Pearson sample skewness; NULL for fewer than 3 values or no spread."""
    n = F.count(x)
    return F.when(n >= 3, F.skewness(x) * F.sqrt(n * (n - 1)) / (n - 2))


def feature_stats(df: DataFrame, col: str, bounds: dict[str, tuple[float | None, float | None]] | None = None,
                  key: str = "ticker") -> DataFrame:
    """Per ``key``: n, min, max, mean, median, sample std and unbiased skew of the
    non-null values of ``col``; keys outside any given inclusive bound are dropped."""
    x = F.col(col)
    stats = df.filter(x.isNotNull()).groupBy(key).agg(
        F.count(x).alias("n"), F.min(x).alias("min"), F.max(x).alias("max"), F.avg(x).alias("mean"),
        F.median(x).alias("median"), F.stddev_samp(x).alias("std"), unbiased_skew(x).alias("skew"),
    )
    for stat, (lo, hi) in (bounds or {}).items():
        if lo is not None:
            stats = stats.filter(F.col(stat) >= lo)
        if hi is not None:
            stats = stats.filter(F.col(stat) <= hi)
    return stats


QUARTILES = (0.25, 0.5, 0.75)
# Share of the rows by which an estimated quantile may miss its rank.
RANK_ERROR = 1e-4


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per feature: n, mean, sample std, min, interpolated quartiles, max.

    A feature with no values still gets a row with n = 0.  Quartiles are exact: a first pass
    estimates a narrow range of values around each of them, a second one counts what lies
    below the ranges and sorts only the values inside.  ``df`` is read twice.
    """
    long = df.select(*[F.col(c).cast("double") for c in cols]).unpivot([], cols, "feature", "value")
    v = F.col("value")
    near = [min(max(q + side * 2 * RANK_ERROR, 0.0), 1.0) for q in QUARTILES for side in (-1, 1)]
    stats = long.groupBy("feature").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, near, round(1 / RANK_ERROR)).alias("near"))
    # One row per feature, so this side is small whatever the number of rows.
    ranges = F.array(*[F.struct(F.lit(i).alias("quartile"), F.col("near")[2 * i].alias("low"), F.col("near")[2 * i + 1].alias("high"))
                       for i in range(len(QUARTILES))])
    values = long.where(v.isNotNull()).join(F.broadcast(stats.select("feature", ranges.alias("ranges"))), "feature")
    # Values below a range are counted as one.
    placed = values.select("feature", "value", F.explode(F.filter("ranges", lambda r: v <= r["high"])).alias("r")).select(
        "feature", "r.quartile", F.when(v >= F.col("r.low"), v).alias("value"))
    order = Window.partitionBy("feature", "quartile").orderBy(F.col("value").asc_nulls_first())
    ranked = placed.groupBy("feature", "quartile", "value").agg(F.count(F.lit(1)).alias("k")).withColumn("through", F.sum("k").over(order))
    place = F.element_at(F.array(*map(F.lit, QUARTILES)), F.col("quartile") + 1) * (F.col("n") - 1)
    below, above = [F.min(F.when(F.col("through") > side(F.col("place")), v)) for side in (F.floor, F.ceil)]
    part = F.first(F.col("place") - F.floor("place"))
    found = (ranked.join(F.broadcast(stats.select("feature", "n")), "feature").withColumn("place", place).groupBy("feature", "quartile")
             .agg(F.when(below == above, below).otherwise(below * (1 - part) + above * part).alias("at")))
    names = ["q25", "q50", "q75"]
    quartiles = found.groupBy("feature").agg(*[F.max(F.when(F.col("quartile") == i, F.col("at"))).alias(name) for i, name in enumerate(names)])
    return stats.join(quartiles, "feature", "left").select("feature", "n", "mean", "std", "min", *names, "max")


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin is closed, empty bins kept."""
    x = F.col(col)
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    lo = values.agg(F.min("x")).scalar()
    hi = values.agg(F.max("x")).scalar()
    width = (hi - lo) / bins
    guess = F.floor((F.col("x") - lo) / width).cast("int") + 1
    # Correct the guess where rounding put a value on the wrong side of a bin edge.
    fixed = (F.when(F.col("x") < lo + (F.col("b0") - 1) * width, F.col("b0") - 1)
             .when(F.col("x") >= lo + F.col("b0") * width, F.col("b0") + 1).otherwise(F.col("b0")))
    binned = values.select("x", F.when(hi == lo, F.lit(1)).otherwise(guess).alias("b0")) \
        .select(F.least(F.greatest(F.when(hi == lo, F.lit(1)).otherwise(fixed), F.lit(1)), F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * width).alias("lower"), (lo + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth ``std * n^(-1/5)`` on ``points`` grid
    points from min to max.

    Each value emits its contribution to every grid point and contributions are
    summed per point; the sum is combined map-side, so only ``points`` partial
    sums per partition are shuffled.  NULL densities when n < 2 or std = 0.
    """
    x = F.col(col)
    values = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.count("x").alias("n"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"),
                       F.max("x").alias("hi"))
    n = stats.select("n").scalar()
    sd = stats.select("sd").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    bw = sd * F.pow(n.cast("double"), -0.2)
    step = (hi - lo) / (points - 1) if points > 1 else F.lit(0.0)
    params = values.select("x", lo.alias("lo"), step.alias("step"), bw.alias("bw"))
    contrib = params.select(F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda j: F.exp(-0.5 * F.pow(F.try_divide(F.col("lo") + j * F.col("step") - F.col("x"), F.col("bw")), 2))))
        .alias("point", "k"))
    sums = contrib.groupBy("point").agg(F.sum("k").alias("s"))
    grid = df.sparkSession.range(points).select(F.col("id").cast("int").alias("point"))
    density = F.when((n >= 2) & (sd > 0), F.col("s") / (n * bw * math.sqrt(2 * math.pi)))
    return grid.join(sums, "point", "left").select("point", (lo + F.col("point") * step).alias("x"),
                                                   density.alias("density"))


def rank_within(df: DataFrame, by: list[str], order, k: int, name: str = "rank") -> DataFrame:
    """Top ``k`` rows of each ``by`` group under ``order`` (ties broken by the order's later keys)."""
    rn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.select("*", rn.alias(name)).filter(F.col(name) <= k)
