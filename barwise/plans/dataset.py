"""The wide feature panel: every feature family and the barrier labels per bar.

Built in one plan: the recursive kernel runs first (it passes the bar columns
through, so its output stays partitioned by ticker), the policy rate and
split-day flags are joined from small calendar-sized tables, the window
families reuse the ticker partitioning, and only the cross-sectional momentum
rank shuffles by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.functions import windows as W
from barwise.operators import clean
from barwise.operators import features as fx
from barwise.operators import labels as lb
from barwise.operators import spectral as sp
from barwise.operators.forecast import rolling_arima_forecast
from barwise.operators.recursive import series_kernel
from barwise.plans import panel
from barwise.sources import market
from barwise.plans.labels import EMA_OUTPUTS, KAMA_OUTPUTS, WILDER_OUTPUTS

# Headline columns of each feature family, in family order.
FAMILY_COLUMNS = {
    "moving_average": ["sma_20", "close_to_sma_20", "open_to_sma_20", "high_to_sma_20", "low_to_sma_20"],
    "sma_cross": ["sma_20_above_50", "sma_20_50_cross", "bars_since_20_50_cross"],
    "range": ["stoch_k_14_3_3", "stoch_d_14_3_3", "williams_r_14"],
    "bollinger": ["bb_mid_20", "bb_upper_20", "bb_lower_20", "bb_bandwidth_20", "bb_width_20", "bb_pct_b_20",
                  "bb_above_upper", "bb_below_lower"],
    "volume": ["rel_volume_20", "rel_turnover_20", "obv", "obv_z_20", "obv_mom_20", "up_down_volume_20"],
    "candle": ["range_pct", "body_pct", "upper_wick", "lower_wick", "gap", "range_expansion", "vw_move"],
    "returns": ["ret", "log_ret", "close_std_14", "hist_vol_20", "skew_14", "kurt_14", "zscore_20", "autocorr_10_5"],
    "momentum": ["momentum_5", "roc_5", "momentum_sharpe_5", "linreg_slope_20", "momentum_rank_5d"],
    "flow": ["cci_20", "mfi_14", "ad_line", "pvt", "pvt_z_50"],
    "calendar": ["day_of_week", "month", "iso_week", "day_of_year", "quarter", "is_month_start", "is_month_end",
                 "is_quarter_start", "is_quarter_end", "is_year_start", "is_year_end", "season", "is_split_day",
                 "rate_change", "rate_changed"],
    "ema": ["ema_20", "close_to_ema_20", "macd", "macd_signal", "macd_hist", "macd_state", "macd_hist_rising",
            "pvo", "pvo_signal"],
    "wilder": ["rsi_14", "atr_14", "plus_di_14", "minus_di_14", "adx_14"],
    "kama": ["kama_30", "close_to_kama_30"],
}
HEADLINE_FEATURES = [c for cols in FAMILY_COLUMNS.values() for c in cols]
HEADLINE_LABELS = ["tbm_2d", "tbm_10d", "tbm_60d", "tbm_friday"]
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]


def all_features(spark: SparkSession, root: str, horizons=lb.HORIZONS) -> DataFrame:
    """Bars with every feature of every family (all periods), ``cusum_event`` and all labels."""
    bars = panel.normalized(spark, root)
    kernel_out = list(dict.fromkeys(EMA_OUTPUTS + WILDER_OUTPUTS + KAMA_OUTPUTS + ["cusum_event"]))
    df = series_kernel(bars, kernel_out, keep=["open", "high", "low", "close", "volume"])
    df = clean.asof_rate(df, panel.rates(spark, root))
    df = fx.split_day_flag(df, panel.splits(spark, root))
    for step in (fx.moving_averages, fx.sma_crosses, fx.range_oscillators, fx.bollinger, fx.volume_features,
                 fx.candle_features, fx.return_statistics, fx.flow_indicators):
        df = step(df)
    df = fx.rate_change(fx.calendar_features(df))
    df = lb.triple_barrier(df, horizons)
    df = fx.momentum_features(df)
    # Infinities from degenerate ratios are treated as missing everywhere downstream.
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double" and f.name not in BAR_COLUMNS]
    return df.select(*[F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c)).alias(c) if c in doubles else F.col(c)
                       for c in df.columns])


def panel_features(spark: SparkSession, root: str, horizons=lb.HORIZONS) -> DataFrame:
    """The rows of ``all_features`` from held statistics, for tables that need no further joins."""
    # What is looked up by date joins the bars while they are narrow; from the kernel on, rows stay with their ticker.
    bars = fx.momentum_rank(panel.normalized(spark, root).select(*BAR_COLUMNS))
    rank = bars.columns[-1]
    bars = fx.split_day_flag(clean.asof_rate(bars, panel.rates(spark, root)), panel.splits(spark, root))
    kernel_out = list(dict.fromkeys(EMA_OUTPUTS + WILDER_OUTPUTS + KAMA_OUTPUTS + ["cusum_event"]))
    known = bars.columns
    df = series_kernel(fx.trailing_inputs(bars), kernel_out, keep=known[2:], statistics=fx.TRAILING)
    # Columns that no later step reads travel as one: every ordered window copies its rows, column by column.
    first = [*kernel_out, "cbr_rate", "is_split_day"]
    base = [*BAR_COLUMNS, "cbr_rate", "atr_14", "cusum_event", rank]
    df = df.select(*base, F.struct(*[W.trailing_name(*one) for one in fx.TRAILING]).alias(W.HELD), F.struct(*first).alias("_first"))
    packed = ["_first"]
    for step in (lambda x: fx.sma_crosses(fx.moving_averages(x)), fx.range_oscillators, fx.bollinger, fx.volume_features, fx.candle_features,
                 fx.return_statistics, fx.flow_indicators, lambda x: fx.rate_change(fx.calendar_features(x)),
                 lambda x: lb.triple_barrier(x, horizons), fx.momentum_features):
        before, df = df.columns, step(df)
        packed.append(f"_part_{len(packed)}")
        df = df.select(*before, F.struct(*[c for c in df.columns if c not in before]).alias(packed[-1]))
    df = df.select(*BAR_COLUMNS, *[f"{part}.*" for part in packed], rank)
    # Infinities from degenerate ratios are treated as missing everywhere downstream.
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double" and f.name not in BAR_COLUMNS}
    return df.select(*[F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c)).alias(c) if c in doubles else F.col(c)
                       for c in df.columns])


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """Bars, the headline feature columns and the headline labels (the diagnostics input)."""
    return panel_features(spark, root).select(*BAR_COLUMNS, *HEADLINE_FEATURES, *HEADLINE_LABELS)


WARMUP_ROWS = 200


def with_segment_features(df: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the ARIMA forecasts of each bar and the Fourier, wavelet and STL features of its latest segment.

    Segments end at every fifth bar; the bars between carry the values of the last
    one, which depend on earlier closes only.
    """
    keys = ["ticker", "date"]
    df = df.join(rolling_arima_forecast(bars), keys, "left")
    latest = Window.partitionBy("ticker").orderBy("date")
    added = []
    for part in (sp.fft_features(bars), sp.wavelet_features(bars), sp.stl_features(bars)):
        df = df.join(part, keys, "left")
        added += [c for c in part.columns if c not in keys]
    return df.withColumns({c: F.last(F.when(~F.isnan(c), F.col(c)), ignorenulls=True).over(latest) for c in added})


def feature_table(spark: SparkSession, root: str, warmup: int = WARMUP_ROWS) -> DataFrame:
    """The training table: every feature, forecast and label per bar, each ticker's first
    ``warmup`` rows and rows with a missing or non-finite value dropped, and
    features on the feature deny list removed.

    The deny list is a handful of names; it is read on the driver to decide
    which columns exist, which the plan needs before it runs.
    """
    df = with_segment_features(all_features(spark, root), panel.normalized(spark, root))
    names = market.deny_names(panel.deny_lists(spark, root), "feature_exclude")
    deny = {r[0] for r in names.collect()}
    df = df.drop(*[c for c in df.columns if c in deny and c not in BAR_COLUMNS])
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    df = df.withColumn("_rn", rank).filter(F.col("_rn") > warmup).drop("_rn")
    return df.dropna()
