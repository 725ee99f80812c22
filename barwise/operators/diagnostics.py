"""Feature diagnostics: leakage, redundancy, low variance, stationarity, multimodality.

Pairwise-complete Pearson correlations for many columns come from one pass
over the rows: each partition multiplies its (value, non-null mask) matrices in
NumPy and emits the partial sums of every pair as a handful of rows; the sums
are then added per pair with a map-side combined aggregate.  The data is read
once however many pairs there are, and no row is ever paired with another.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.shipping import ship_by_value

SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _finite(col: str):
    x = F.col(col).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def pair_sums(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per ordered pair (a, b): sums over rows where both are finite.

    Columns are centred by their global means first so the second moments keep
    their precision.  Output: ``a, b, n, sx, sy, sxx, syy, sxy`` (x from a, y from b).
    """
    ship_by_value(sys.modules[__name__])
    probe = df.select(*[_finite(c).alias(c) for c in cols])
    moments = probe.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    # A column with no spread at all has no correlation with anything; leave it out.
    cols = [c for i, c in enumerate(cols)
            if moments[f"s_{i}"] is not None and moments[f"s_{i}"] > 1e-12 * abs(moments[f"m_{i}"] or 0.0)]
    means = {c: moments[f"m_{[*probe.columns].index(c)}"] for c in cols}
    vals = probe.select(*cols)
    centre = [float(means[c]) for c in cols]
    k = len(cols)
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType())]
                          + [T.StructField(s, T.DoubleType()) for s in SUMS])

    def partial(batches):
        acc = None
        for pdf in batches:
            x = pdf.to_numpy(dtype=float) - np.asarray(centre)
            m = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            parts = (m.T @ m, x.T @ m, m.T @ x, (x * x).T @ m, m.T @ (x * x), x.T @ x)
            acc = parts if acc is None else tuple(a + p for a, p in zip(acc, parts))
        if acc is None:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype(np.int32), "j": jj.ravel().astype(np.int32),
                            **{s: a.ravel() for s, a in zip(SUMS, acc)}})

    sums = vals.mapInPandas(partial, schema).groupBy("i", "j").agg(*[F.sum(s).alias(s) for s in SUMS])
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, a string")
    names_b = names.withColumnRenamed("i", "j").withColumnRenamed("a", "b")
    return sums.join(F.broadcast(names), "i").join(F.broadcast(names_b), "j").select("a", "b", *SUMS)


def pair_corr(sums: DataFrame) -> DataFrame:
    """Pearson correlation from pair sums; NULL for constant or too-short pairs."""
    n = F.col("n")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / n
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    defined = (n >= 2) & (vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy"))
    return sums.select("a", "b", "n", F.when(defined, cov / F.sqrt(vx * vy)).alias("corr"))


def leakage_check(df: DataFrame, features: list[str], labels: list[str], threshold: float = 0.5) -> DataFrame:
    """Feature-label pairs with absolute correlation above ``threshold`` (strict)."""
    corr = pair_corr(pair_sums(df, features + labels))
    return corr.filter(F.col("a").isin(features) & F.col("b").isin(labels) & (F.abs("corr") > threshold)) \
        .select(F.col("a").alias("feature"), F.col("b").alias("label"), "corr")


def redundancy_check(df: DataFrame, features: list[str], threshold: float = 0.95) -> DataFrame:
    """Unordered feature pairs (a < b by name) with absolute correlation above ``threshold``."""
    corr = pair_corr(pair_sums(df, features))
    return corr.filter((F.col("a") < F.col("b")) & (F.abs("corr") > threshold)) \
        .select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "corr")


def long_values(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """``(keep..., feature, value)`` rows of the finite values of ``cols``."""
    keep = keep or []
    wide = df.select(*keep, *[_finite(c).alias(c) for c in cols])
    return wide.unpivot(keep, cols, "feature", "value").filter(F.col("value").isNotNull())


def low_variance_check(df: DataFrame, features: list[str], threshold: float = 1e-4) -> DataFrame:
    """Features whose sample variance over finite values is below ``threshold``."""
    var = long_values(df, features).groupBy("feature").agg(
        F.count("value").alias("n"), F.var_samp("value").alias("variance"))
    return var.filter((F.col("n") >= 2) & (F.col("variance") < threshold)).select("feature", "variance")


# ---------------------------------------------------------------- multimodality

def multimodality_check(df: DataFrame, features: list[str], score: float = 5000.0, min_distinct: int = 20,
                        resolution: float = 1e-3) -> DataFrame:
    """Two-cluster score of each feature's standardised values.

    One-dimensional 2-means splits the sorted values into a lower and an upper
    part; the score is the Calinski-Harabasz index ``(n - 2) * between / within``
    of the best split.  Standardised values are grouped into cells of width
    ``resolution`` (one shuffle of cell sums, bounded by the value range, not the
    row count) and every cell boundary is tried with prefix sums.  Returns all
    features with at least ``min_distinct`` distinct values, flagged above ``score``.
    """
    long = long_values(df, features)
    stats = long.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s"),
                                        F.count_distinct("value").alias("distinct"))
    z = long.join(F.broadcast(stats.filter(F.col("distinct") >= min_distinct)), "feature") \
        .select("feature", ((F.col("value") - F.col("m")) / F.col("s")).alias("z"))
    cells = z.groupBy("feature", F.floor(F.col("z") / resolution).alias("cell")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("z").alias("s1"), F.sum(F.col("z") * F.col("z")).alias("s2"))
    cum = Window.partitionBy("feature").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("feature")
    pref = cells.select("feature", "cell", F.sum("c").over(cum).alias("n1"), F.sum("s1").over(cum).alias("t1"),
                        F.sum("c").over(whole).alias("n"), F.sum("s1").over(whole).alias("t"),
                        F.sum("s2").over(whole).alias("q"))
    n2 = F.col("n") - F.col("n1")
    between = F.col("t1") * F.col("t1") / F.col("n1") + (F.col("t") - F.col("t1")) ** 2 / n2 - F.col("t") ** 2 / F.col("n")
    within = F.col("q") - F.col("t1") * F.col("t1") / F.col("n1") - (F.col("t") - F.col("t1")) ** 2 / n2
    split = pref.filter(n2 > 0).select("feature", "n", between.alias("b"), within.alias("w"))
    best = split.groupBy("feature").agg(
        F.max(F.when(F.col("w") > 0, (F.col("n") - 2) * F.col("b") / F.col("w"))).alias("ch_score"))
    return best.select("feature", "ch_score", (F.col("ch_score") > score).alias("multimodal"))


# ---------------------------------------------------------------- stationarity

# MacKinnon (1994) response-surface coefficients for the augmented Dickey-Fuller
# test with a constant and one series: tau bounds and the small-p / large-p
# polynomials (constant term first) mapping the statistic to a normal quantile.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    q = sum(c * stat ** i for i, c in enumerate(coefs))
    return 0.5 * (1.0 + math.erf(q / math.sqrt(2.0)))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid, rank


def adf_stat(series: np.ndarray) -> float | None:
    """ADF t-statistic with a constant, lag chosen by AIC up to ``12 (n/100)^(1/4)``."""
    y = series[~np.isnan(series)]
    n = len(y)
    if n <= 100 or np.ptp(y) == 0:
        return None
    dy = np.diff(y)
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(maxlag, len(dy) // 2 - 2)

    def design(lag: int, start: int):
        rows = len(dy) - start
        cols = [np.ones(rows), y[start:len(dy)]]
        for i in range(1, lag + 1):
            cols.append(dy[start - i:len(dy) - i])
        return dy[start:], np.column_stack(cols)

    best_lag, best_aic = 0, np.inf
    for lag in range(maxlag + 1):
        target, x = design(lag, maxlag)
        _, resid, _ = _ols(target, x)
        nobs = len(target)
        aic = nobs * math.log(max(float(resid @ resid) / nobs, 1e-300)) + 2 * x.shape[1]
        if aic < best_aic:
            best_lag, best_aic = lag, aic
    target, x = design(best_lag, max(best_lag, 1) if best_lag else 0)
    beta, resid, rank = _ols(target, x)
    dof = len(target) - x.shape[1]
    if rank < x.shape[1] or dof <= 0:
        return None
    sigma2 = float(resid @ resid) / dof
    try:
        cov = sigma2 * np.linalg.inv(x.T @ x)
    except np.linalg.LinAlgError:
        return None
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else 0.0
    return float(beta[1] / se) if se > 0 else None


def stationarity_check(df: DataFrame, features: list[str], p: float = 0.05, key: str = "ticker",
                       order: str = "date") -> DataFrame:
    """Mean ADF p-value per feature across series; flagged when above ``p`` (a unit root is likely).

    One series' history is a group, with all its features side by side.
    """
    ship_by_value(sys.modules[__name__])
    wide = df.select(key, order, *[_finite(c).alias(c) for c in features])
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("p_value", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        stats = [(name, adf_stat(pdf[name].to_numpy(dtype=float))) for name in features]
        return pd.DataFrame([(name, adf_pvalue(stat)) for name, stat in stats if stat is not None], columns=["feature", "p_value"])

    per_series = wide.groupBy(key).applyInPandas(run, schema).filter(F.col("p_value").isNotNull())
    per_feature = per_series.groupBy("feature").agg(F.avg("p_value").alias("mean_p_value"),
                                                    F.count(F.lit(1)).alias("series"))
    return per_feature.select("feature", "mean_p_value", "series", (F.col("mean_p_value") > p).alias("non_stationary"))


# ---------------------------------------------------------------- combined report

def diagnostics_report(leak: DataFrame, redundant: DataFrame, low_var: DataFrame, stationarity: DataFrame,
                       multimodal: DataFrame, described: DataFrame) -> DataFrame:
    """All findings as ``(check, feature, other, value)``, worst first, with the
    describe statistics of each flagged feature.

    Both features of a redundant pair are flagged, each with a row of its own."""
    turned = redundant.select(F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "corr")
    redundant = redundant.select("feature_a", "feature_b", "corr").unionByName(turned)
    findings = (
        leak.select(F.lit("leakage").alias("check"), "feature", F.col("label").alias("other"),
                    F.abs("corr").alias("value"), F.lit(1).alias("severity"))
        .unionByName(redundant.select(F.lit("redundancy").alias("check"), F.col("feature_a").alias("feature"),
                                      F.col("feature_b").alias("other"), F.abs("corr").alias("value"),
                                      F.lit(2).alias("severity")))
        .unionByName(low_var.select(F.lit("low_variance").alias("check"), "feature", F.lit(None).cast("string").alias("other"),
                                    F.col("variance").alias("value"), F.lit(3).alias("severity")))
        .unionByName(stationarity.filter("non_stationary").select(
            F.lit("non_stationary").alias("check"), "feature", F.lit(None).cast("string").alias("other"),
            F.col("mean_p_value").alias("value"), F.lit(4).alias("severity")))
        .unionByName(multimodal.filter("multimodal").select(
            F.lit("multimodal").alias("check"), "feature", F.lit(None).cast("string").alias("other"),
            F.col("ch_score").alias("value"), F.lit(5).alias("severity")))
    ).distinct()
    # The lower a variance, the worse; all other values are worse when high.
    badness = F.when(F.col("check") == "low_variance", -F.col("value")).otherwise(F.col("value"))
    rank = F.row_number().over(Window.orderBy("severity", badness.desc(), "feature", "other"))
    return findings.join(described, "feature", "left").select(rank.alias("position"), "check", "feature", "other",
                                                             "value", *[c for c in described.columns if c != "feature"])
