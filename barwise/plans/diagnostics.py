"""Diagnostics jobs over the headline feature panel and its barrier labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import aggregates as agg
from barwise.operators import diagnostics as dg
from barwise.plans import features, labels
from barwise.plans.dataset import HEADLINE_FEATURES, HEADLINE_LABELS, feature_panel


def kept_panel(spark: SparkSession, root: str) -> DataFrame:
    """The feature panel for checks that read it more than once; its windows are computed only the first time."""
    return feature_panel(spark, root).persist()


def leakage_check(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    return dg.leakage_check(kept_panel(spark, root), HEADLINE_FEATURES, HEADLINE_LABELS, threshold)


def redundancy_check(spark: SparkSession, root: str, threshold: float = 0.95) -> DataFrame:
    return dg.redundancy_check(kept_panel(spark, root), HEADLINE_FEATURES, threshold)


def low_variance_check(spark: SparkSession, root: str, threshold: float = 1e-4) -> DataFrame:
    return dg.low_variance_check(feature_panel(spark, root), HEADLINE_FEATURES, threshold)


def stationarity_check(spark: SparkSession, root: str, p: float = 0.05) -> DataFrame:
    return dg.stationarity_check(feature_panel(spark, root), HEADLINE_FEATURES, p)


def multimodality_check(spark: SparkSession, root: str, score: float = 5000.0) -> DataFrame:
    return dg.multimodality_check(kept_panel(spark, root), HEADLINE_FEATURES, score)


def diagnostics_report(spark: SparkSession, root: str) -> DataFrame:
    panel = kept_panel(spark, root)
    report = dg.diagnostics_report(
        dg.leakage_check(panel, HEADLINE_FEATURES, HEADLINE_LABELS),
        dg.redundancy_check(panel, HEADLINE_FEATURES),
        dg.low_variance_check(panel, HEADLINE_FEATURES),
        dg.stationarity_check(panel, HEADLINE_FEATURES),
        dg.multimodality_check(panel, HEADLINE_FEATURES),
        agg.describe(panel, HEADLINE_FEATURES),
    )
    return report


# ---------------------------------------------------------------- DuckDB statements of the same results

_FAMILY_SQL = [
    (features.MOVING_AVERAGE_FEATURES_SQL, "moving_average"), (features.SMA_CROSS_SIGNALS_SQL, "sma_cross"),
    (features.RANGE_OSCILLATORS_SQL, "range"), (features.BOLLINGER_FEATURES_SQL, "bollinger"),
    (features.VOLUME_FEATURES_SQL, "volume"), (features.CANDLE_FEATURES_SQL, "candle"),
    (features.RETURN_STATISTICS_SQL, "returns"), (features.MOMENTUM_FEATURES_SQL, "momentum"),
    (features.FLOW_INDICATORS_SQL, "flow"), (features.CALENDAR_AND_EVENT_FLAGS_SQL, "calendar"),
    (labels.EMA_FEATURES_SQL, "ema"), (labels.RSI_ATR_ADX_SQL, "wilder"), (labels.KAMA_FEATURE_SQL, "kama"),
    (labels.TRIPLE_BARRIER_LABELS_SQL, "labels"),
]

_FEATURE_PANEL_CTE = (
    "WITH " + ", ".join(f"{name} AS MATERIALIZED ({sql})" for sql, name in _FAMILY_SQL)
    + ", fp AS MATERIALIZED (SELECT * FROM "
    + " JOIN ".join(name if i == 0 else f"{name} USING (ticker, date)" for i, (_, name) in enumerate(_FAMILY_SQL))
    + ")"
)


def _unpivot_one_row(pairs: list[tuple[str, str]], inner: str) -> str:
    aggs = ", ".join(f"{inner.format(a=a, b=b)} AS \"{a}|{b}\"" for a, b in pairs)
    rows = " UNION ALL ".join(f"SELECT '{a}' AS x, '{b}' AS y, \"{a}|{b}\" AS corr FROM c" for a, b in pairs)
    return f"c AS (SELECT {aggs} FROM fp), u AS ({rows})"


LEAKAGE_CHECK_SQL = (
    _FEATURE_PANEL_CTE + ", "
    + _unpivot_one_row([(f, lab) for f in HEADLINE_FEATURES for lab in HEADLINE_LABELS], "corr({a}, {b})")
    + " SELECT x AS feature, y AS label, corr FROM u WHERE corr IS NOT NULL AND NOT isnan(corr) AND abs(corr) > 0.5"
)

REDUNDANCY_CHECK_SQL = (
    _FEATURE_PANEL_CTE + ", "
    + _unpivot_one_row([(min(a, b), max(a, b)) for i, a in enumerate(HEADLINE_FEATURES)
                        for b in HEADLINE_FEATURES[i + 1:]], "corr({a}, {b})")
    + " SELECT x AS feature_a, y AS feature_b, corr FROM u WHERE corr IS NOT NULL AND NOT isnan(corr) AND abs(corr) > 0.95"
)

LOW_VARIANCE_CHECK_SQL = (
    _FEATURE_PANEL_CTE
    + ", u AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, count({f}) AS n, var_samp({f}) AS variance FROM fp" for f in HEADLINE_FEATURES)
    + ") SELECT feature, variance FROM u WHERE n >= 2 AND variance < 1e-4"
)
