"""Feature browsing jobs: per-ticker stats, describe tables, histograms and densities.

By default they summarise the return-statistics family of the normalised
panel; every operator takes any DataFrame and column list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import aggregates as agg
from barwise.plans import features
from barwise.plans.features import MOVING_AVERAGE_FEATURES_SQL, RETURN_STATISTICS_SQL
from barwise.session import materialize

RETURN_FEATURES = ["ret", "log_ret", "close_std_14", "hist_vol_20", "skew_14", "kurt_14", "zscore_20", "autocorr_10_5"]


def feature_stats(spark: SparkSession, root: str, col: str = "zscore_20",
                  bounds: dict | None = None) -> DataFrame:
    return agg.feature_stats(features.return_statistics(spark, root), col, bounds)


def describe_features(spark: SparkSession, root: str, cols: list[str] | None = None) -> DataFrame:
    cols = cols or RETURN_FEATURES
    return agg.describe(materialize(features.return_statistics(spark, root).select(*cols)), cols)


def feature_series(spark: SparkSession, root: str, feature: str = "close_to_sma_20", tickers: list[str] | None = None,
                   start: str | None = None, end: str | None = None, family=features.moving_average_features) -> DataFrame:
    """``ticker, date, value`` of one feature for the chosen tickers and dates, both ends included.

    ``family`` is the feature job that has the column.  Values rest on each ticker's whole
    history, whatever the start.
    """
    rows = family(spark, root).select("ticker", "date", F.col(feature).cast("double").alias("value"))
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin(tickers))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start).cast("date"))
    return rows if end is None else rows.where(F.col("date") <= F.lit(end).cast("date"))


def histogram(spark: SparkSession, root: str, col: str = "ret", bins: int = 50) -> DataFrame:
    return agg.histogram(features.return_statistics(spark, root), col, bins)


def kernel_density(spark: SparkSession, root: str, col: str = "ret", points: int = 200) -> DataFrame:
    return agg.kernel_density(features.return_statistics(spark, root), col, points)


# ---------------------------------------------------------------- DuckDB statements of the same results

_RS = f"rs AS ({RETURN_STATISTICS_SQL})"

FEATURE_STATS_SQL = f"""
WITH {_RS}
SELECT ticker, count(zscore_20) AS n, min(zscore_20) AS min, max(zscore_20) AS max, avg(zscore_20) AS mean,
       median(zscore_20) AS median, stddev_samp(zscore_20) AS std,
       CASE WHEN count(zscore_20) >= 3 THEN skewness(zscore_20) END AS skew
FROM rs WHERE zscore_20 IS NOT NULL GROUP BY ticker
"""

DESCRIBE_FEATURES_SQL = f"""
WITH {_RS}, u AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c} AS value FROM rs" for c in RETURN_FEATURES)})
SELECT feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM u GROUP BY feature
"""

FEATURE_SERIES_SQL = f"SELECT ticker, date, close_to_sma_20 AS value FROM ({MOVING_AVERAGE_FEATURES_SQL})"

HISTOGRAM_SQL = f"""
WITH {_RS}, v AS (SELECT ret AS x FROM rs WHERE ret IS NOT NULL),
p AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
g AS (SELECT v.x, p.*, CASE WHEN p.hi = p.lo THEN 1 ELSE CAST(floor((v.x - p.lo) / p.w) AS INTEGER) + 1 END AS b0
      FROM v, p),
b AS (SELECT least(greatest(CASE WHEN hi = lo THEN 1 WHEN x < lo + (b0 - 1) * w THEN b0 - 1
                                 WHEN x >= lo + b0 * w THEN b0 + 1 ELSE b0 END, 1), 50) AS bin FROM g),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin, p.lo + (s.bin - 1) * p.w AS lower, p.lo + s.bin * p.w AS upper,
       coalesce(c.cnt, 0) AS count
FROM (SELECT unnest(range(1, 51)) AS bin) s CROSS JOIN p LEFT JOIN c ON c.bin = s.bin
"""

KERNEL_DENSITY_SQL = f"""
WITH {_RS}, v AS (SELECT ret AS x FROM rs WHERE ret IS NOT NULL),
p AS (SELECT count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, (max(x) - min(x)) / 199 AS step,
             stddev_samp(x) * pow(count(x), -0.2) AS bw FROM v),
g AS (SELECT CAST(unnest(range(0, 200)) AS INTEGER) AS point)
SELECT g.point, p.lo + g.point * p.step AS x,
       CASE WHEN p.n >= 2 AND p.sd > 0 THEN sum(exp(-0.5 * pow((p.lo + g.point * p.step - v.x) / p.bw, 2)))
            / (p.n * p.bw * sqrt(2 * pi())) END AS density
FROM g CROSS JOIN p CROSS JOIN v GROUP BY g.point, p.lo, p.step, p.n, p.sd, p.bw
"""
