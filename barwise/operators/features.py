"""Technical and statistical features computed with ordered windows.

Each builder takes a bar panel (``ticker, date, open, high, low, close,
volume``) and returns it with feature columns appended.  Columns of one
dependency layer are produced by a single ``select`` so that all their frames
share one shuffle by ticker and one sort; later layers reuse that partitioning
(the plan shows a single Exchange for a whole family).

Rolling statistics follow the full-window rule: NULL until all ``n`` values in
the frame are present.  Ratios guard their denominators with ``1e-9`` where the
definition says so and otherwise use ``try_divide`` so a zero denominator gives
NULL rather than failing the job.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions import windows as W
from barwise.functions.windows import EPS

SMA_PERIODS = (3, 5, 7, 10, 15, 20, 30, 40, 50, 70, 100, 150, 200)
CROSS_PAIRS = ((70, 200), (50, 200), (20, 50), (7, 15), (3, 10), (3, 7))
WILLIAMS_PERIODS = (5, 7, 14, 21, 30)
VOLUME_PERIODS = (5, 7, 14, 20, 30)
STAT_PERIODS = (7, 14, 21)
MOMENTUM_PERIODS = (3, 5, 7, 10, 14, 21, 30, 60, 100)
ROC_PERIODS = (5, 10, 20)



def _bar_cols() -> tuple[Column, Column, Column, Column, Column]:
    return tuple(F.col(x) for x in ("close", "open", "high", "low", "volume"))


def _prev(x: Column, k: int = 1) -> Column:
    return W.lag(x, k)


def _short_mean(x: Column, n: int) -> Column:
    """Rolling mean over so few rows that looking back at each one is cheaper than a frame."""
    total = x if n == 1 else _prev(x, n - 1)
    for k in range(n - 2, -1, -1):
        total = total + (_prev(x, k) if k else x)
    return total / n


def _row_number() -> Column:
    return F.row_number().over(W.series())


# ---------------------------------------------------------------- moving averages

def moving_averages(bars: DataFrame, periods=SMA_PERIODS) -> DataFrame:
    """``sma_n`` of the close and the distance of open, high, low and close from it."""
    c, o, h, l, v = _bar_cols()
    past = W.Trailing(bars)
    with_sma = bars.select("*", *[past("close", "mean", n).alias(f"sma_{n}") for n in periods])
    dist = []
    for n in periods:
        s = F.col(f"sma_{n}")
        for name in ("close", "open", "high", "low"):
            dist.append(((F.col(name) - s) / (s + EPS)).alias(f"{name}_to_sma_{n}"))
    return with_sma.select("*", *dist)


def sma_crosses(with_sma: DataFrame, pairs=CROSS_PAIRS) -> DataFrame:
    """Fast-over-slow state, +1/-1 crosses and bars since the latest cross.

    A comparison with a NULL average is false, so warm-up rows have state 0 and
    the first row where both averages exist may register a cross.
    """
    states = [W.above(F.col(f"sma_{f}"), F.col(f"sma_{s}")).cast("int").alias(f"sma_{f}_above_{s}")
              for f, s in pairs]
    step1 = with_sma.select("*", *states, _row_number().alias("_rn"))
    crosses = [F.coalesce(F.col(f"sma_{f}_above_{s}") - _prev(F.col(f"sma_{f}_above_{s}")), F.lit(0))
               .alias(f"sma_{f}_{s}_cross") for f, s in pairs]
    step2 = step1.select("*", *crosses)
    since = []
    for f, s in pairs:
        last = F.max(F.when(F.col(f"sma_{f}_{s}_cross") != 0, F.col("_rn"))).over(W.cumulative())
        since.append((F.col("_rn") - F.coalesce(last, F.lit(1))).alias(f"bars_since_{f}_{s}_cross"))
    return step2.select("*", *since).drop("_rn")


# ---------------------------------------------------------------- ranges and bands

def range_oscillators(bars: DataFrame, k: int = 14, d: int = 3, smooth_k: int = 3,
                      williams=WILLIAMS_PERIODS) -> DataFrame:
    """Stochastic %K/%D and Williams %R over trailing high-low ranges."""
    c, o, h, l, v = _bar_cols()
    past = W.Trailing(bars)
    lo, hi = past("low", "min", k), past("high", "max", k)
    raw = F.try_divide(100 * (c - lo), hi - lo)
    wr = [F.try_divide(-100 * (past("high", "max", n) - c), past("high", "max", n) - past("low", "min", n)).alias(f"williams_r_{n}")
          for n in williams]
    step1 = bars.select("*", raw.alias("_stoch_raw"), *wr)
    step2 = step1.select("*", _short_mean(F.col("_stoch_raw"), smooth_k).alias(f"stoch_k_{k}_{d}_{smooth_k}"))
    step3 = step2.select("*", _short_mean(F.col(f"stoch_k_{k}_{d}_{smooth_k}"), d).alias(f"stoch_d_{k}_{d}_{smooth_k}"))
    return step3.drop("_stoch_raw")


def bollinger(bars: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Bollinger bands (population sigma) with bandwidth, width, %B and breakout flags."""
    c, o, h, l, v = _bar_cols()
    past = W.Trailing(bars)
    step1 = bars.select("*", past("close", "mean", n).alias(f"bb_mid_{n}"), past("close", "pop_std", n).alias("_bb_sd"))
    mid, sd = F.col(f"bb_mid_{n}"), F.col("_bb_sd")
    step2 = step1.select("*", (mid + k * sd).alias(f"bb_upper_{n}"), (mid - k * sd).alias(f"bb_lower_{n}"))
    up, low = F.col(f"bb_upper_{n}"), F.col(f"bb_lower_{n}")
    return step2.select(
        "*",
        F.try_divide(100 * (up - low), mid).alias(f"bb_bandwidth_{n}"),
        ((up - low) / (mid + EPS)).alias(f"bb_width_{n}"),
        ((c - low) / (up - low + EPS)).alias(f"bb_pct_b_{n}"),
        W.above(c, up).cast("int").alias("bb_above_upper"),
        W.below(c, low).cast("int").alias("bb_below_lower"),
    ).drop("_bb_sd")


# ---------------------------------------------------------------- volume

def _volume_terms() -> tuple[Column, Column, Column]:
    """Change of the on-balance volume, and the volume of days that rise and of the others."""
    v, move = F.col("volume"), F.col("close") - _prev(F.col("close"))
    return (F.when(_row_number() == 1, v).otherwise(F.signum(move) * v), F.when(move > 0, v).otherwise(F.lit(0.0)),
            F.when(move <= 0, v).otherwise(F.lit(0.0)))


def _running(x: Column) -> Column:
    """Running sum, NULL where the bar itself has no value."""
    return F.when(x.isNotNull(), F.sum(x).over(W.cumulative()))


def volume_features(bars: DataFrame, periods=VOLUME_PERIODS, ratio_window: int = 20) -> DataFrame:
    """Relative volume and turnover, on-balance volume with its z-score and momentum,
    and the up-day / down-day volume ratio."""
    c, o, h, l, v = _bar_cols()
    past = W.Trailing(bars)
    obv_term, up_vol, down_vol = _volume_terms()
    step1 = bars.select(
        "*",
        *[(v / (past("volume", "mean", n) + EPS)).alias(f"rel_volume_{n}") for n in periods],
        *[(c * v / (past("_turnover", "mean", n, c * v) + EPS)).alias(f"rel_turnover_{n}") for n in periods],
        obv_term.alias("_obv_term"),
        up_vol.alias("_up_vol"), down_vol.alias("_down_vol"),
    )
    step2 = step1.select(
        "*",
        _running(F.col("_obv_term")).alias("obv"),
        (past("_up_vol", "mean", ratio_window) / (past("_down_vol", "mean", ratio_window) + EPS))
        .alias(f"up_down_volume_{ratio_window}"),
    )
    obv = F.col("obv")
    step3 = step2.select(
        "*",
        *[past("obv", "mean", n).alias(f"_obv_sma_{n}") for n in periods],
        *[W.zscore(obv, past("obv", "mean", n), past("obv", "std", n)).alias(f"obv_z_{n}") for n in periods],
    )
    mom = []
    for n in periods:
        s = F.col(f"_obv_sma_{n}")
        mom.append(((s - _prev(s, n)) / (F.abs(_prev(s, n)) + EPS)).alias(f"obv_mom_{n}"))
    out = step3.select("*", *mom)
    return out.drop("_obv_term", "_up_vol", "_down_vol", *[f"_obv_sma_{n}" for n in periods])


# ---------------------------------------------------------------- candles

def candle_features(bars: DataFrame, rel_volume_window: int = 20) -> DataFrame:
    """Bar shape relative to the close, overnight gap, range expansion and the
    volume-weighted intraday move."""
    c, o, h, l, v = _bar_cols()
    ce = c + EPS
    pc = _prev(c)
    return bars.select(
        "*",
        ((h - l) / ce).alias("range_pct"),
        ((c - o) / ce).alias("body_pct"),
        F.when(o.isNotNull(), (h - F.greatest(o, c)) / ce).alias("upper_wick"),
        F.when(o.isNotNull(), (F.least(o, c) - l) / ce).alias("lower_wick"),
        ((o - pc) / (pc + EPS)).alias("gap"),
        ((h - l) / (_prev(h) - _prev(l) + EPS)).alias("range_expansion"),
        ((c - o) / ce * (v / (W.Trailing(bars)("volume", "mean", rel_volume_window) + EPS))).alias("vw_move"),
    )


# ---------------------------------------------------------------- returns and dispersion

def _corr(x: Column, y: Column, n: int) -> Column:
    w = W.trailing(n)
    return F.try_divide(F.covar_samp(x, y).over(w), F.stddev_samp(x).over(w) * F.stddev_samp(y).over(w))


def return_statistics(bars: DataFrame, periods=STAT_PERIODS, vol_window: int = 20, z_window: int = 20,
                      ac_window: int = 10, ac_lag: int = 5) -> DataFrame:
    """Simple and log returns, rolling close dispersion, skew and kurtosis of log
    returns, historical volatility, close z-score and in-window autocorrelation."""
    c, o, h, l, v = _bar_cols()
    pc = _prev(c)
    step1 = bars.select("*", (F.try_divide(c, pc) - 1).alias("ret"), F.ln(F.try_divide(c, pc)).alias("log_ret"))
    r = F.col("log_ret")
    pairs = ac_window - ac_lag
    past = W.Trailing(bars)
    if pairs == ac_lag and W.trailing_name("log_ret", "halves", ac_window) in past.held:
        ac = past("log_ret", "halves", ac_window)
    else:
        step1 = step1.select("*", _prev(r, ac_lag).alias("_r_lag"), F.count(r).over(W.trailing(ac_window)).alias("_r_n"))
        ac = F.when(F.col("_r_n") == ac_window, _corr(r, F.col("_r_lag"), pairs))
    step2 = step1.select(
        "*",
        *[past("close", "std", n).alias(f"close_std_{n}") for n in periods],
        *[past("log_ret", "skew", n).alias(f"skew_{n}") for n in periods],
        *[past("log_ret", "kurt", n).alias(f"kurt_{n}") for n in periods],
        (past("log_ret", "std", vol_window) * math.sqrt(252)).alias(f"hist_vol_{vol_window}"),
        W.zscore(c, past("close", "mean", z_window), past("close", "std", z_window)).alias(f"zscore_{z_window}"),
        ac.alias(f"autocorr_{ac_window}_{ac_lag}"),
    )
    return step2.drop("_r_lag", "_r_n")


# ---------------------------------------------------------------- momentum

def momentum_features(bars: DataFrame, periods=MOMENTUM_PERIODS, roc_periods=ROC_PERIODS,
                      slope_window: int = 20, rank_period: int = 5) -> DataFrame:
    """Momentum, rate of change, momentum Sharpe, normalised regression slope and the
    cross-sectional momentum rank."""
    c, o, h, l, v = _bar_cols()
    pc = _prev(c)
    past, rank = W.Trailing(bars), f"momentum_rank_{rank_period}d"
    step1 = bars.select("*", F.ln(F.try_divide(c, pc)).alias("_log_ret"), _row_number().alias("_rn"))
    r = F.col("_log_ret")
    slope = past("close", "slope", slope_window, lambda: W.full(F.regr_slope(c, F.col("_rn")), c, slope_window))
    step2 = step1.select(
        "*",
        *[(F.try_divide(c, _prev(c, n)) - 1).alias(f"momentum_{n}") for n in periods],
        *[F.try_divide(100 * (c - _prev(c, n)), _prev(c, n)).alias(f"roc_{n}") for n in roc_periods],
        *[(past("log_ret", "mean", n, r) / (past("log_ret", "std", n, r) + EPS)).alias(f"momentum_sharpe_{n}") for n in periods],
        (slope / (past("close", "mean", slope_window) + EPS)).alias(f"linreg_slope_{slope_window}"),
    ).drop("_log_ret", "_rn")
    return step2 if rank in bars.columns else cross_sectional_rank(step2, f"momentum_{rank_period}", rank)


def momentum_rank(bars: DataFrame, period: int = 5) -> DataFrame:
    """Bars with the cross-sectional momentum rank alone."""
    c = F.col("close")
    moved = bars.select("*", (F.try_divide(c, _prev(c, period)) - 1).alias("_momentum"))
    return cross_sectional_rank(moved, "_momentum", f"momentum_rank_{period}d").drop("_momentum")


def cross_sectional_rank(df: DataFrame, col: str, out: str, by: str = "date") -> DataFrame:
    """Average rank of ties among non-null values on the same ``by`` value, divided
    by their count (pandas ``rank(pct=True)``).  Shuffles once by ``by``."""
    x = F.col(col)
    day = Window.partitionBy(by)
    rank = F.rank().over(Window.partitionBy(by).orderBy(x.asc_nulls_last()))
    ties = F.count(F.lit(1)).over(Window.partitionBy(by, col))
    pct = (rank + (ties - 1) / 2.0) / F.count(x).over(day)
    return df.select("*", F.when(x.isNotNull(), pct).alias(out))


# ---------------------------------------------------------------- money flow

def _flows(typical: Column) -> tuple[Column, Column]:
    """Money that flows in on bars with a rising typical price, and out on bars with a falling one."""
    before, flow = _prev(typical), typical * F.col("volume")
    return F.when(typical > before, flow).otherwise(F.lit(0.0)), F.when(typical < before, flow).otherwise(F.lit(0.0))


def _trend_term() -> Column:
    c, pc = F.col("close"), _prev(F.col("close"))
    return F.col("volume") * (c - pc) / (pc + EPS)


def flow_indicators(bars: DataFrame, cci_window: int = 20, mfi_window: int = 14, pvt_window: int = 50) -> DataFrame:
    """Commodity channel index, money flow index, accumulation/distribution line and
    price-volume trend with its z-score."""
    c, o, h, l, v = _bar_cols()
    step1 = bars.select("*", ((h + l + c) / 3).alias("_tp"))
    t, past = F.col("_tp"), W.Trailing(bars)
    w = W.trailing(cci_window)
    mean_tp = past("_tp", "mean", cci_window)
    mad = past("_tp", "mad", cci_window, lambda: F.aggregate(
        F.collect_list(t).over(w), F.lit(0.0), lambda acc, x: acc + F.abs(x - F.avg(t).over(w))) / cci_window)
    # A flat window has no deviation; rounding in the mean must not turn 0/0 into a value.
    cci = F.when(mean_tp.isNotNull() & (mad > F.abs(mean_tp) * 1e-12), (t - mean_tp) / (0.015 * mad))
    pos, neg = _flows(t)
    ad_term = F.when(h == l, F.lit(0.0)).otherwise(v * (2 * c - h - l) / (h - l))
    step2 = step1.select(
        "*", cci.alias(f"cci_{cci_window}"),
        pos.alias("_pos"), neg.alias("_neg"), ad_term.alias("_ad"), _trend_term().alias("_pvt"),
    )
    ps, ns = past("_pos", "sum", mfi_window), past("_neg", "sum", mfi_window)
    step3 = step2.select(
        "*",
        F.try_divide(100 * ps, ps + ns).alias(f"mfi_{mfi_window}"),
        _running(F.col("_ad")).alias("ad_line"),
        _running(F.col("_pvt")).alias("pvt"),
    )
    p = F.col("pvt")
    step4 = step3.select("*", W.zscore(p, past("pvt", "mean", pvt_window), past("pvt", "std", pvt_window)).alias(f"pvt_z_{pvt_window}"))
    return step4.drop("_tp", "_pos", "_neg", "_ad", "_pvt")


# ---------------------------------------------------------------- calendar and events

def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Weekday (Monday 0), month, ISO week, day of year, quarter, calendar period
    boundary flags and season (Dec-Feb 0 ... Sep-Nov 3)."""
    d = F.col(date)
    m = F.month(d)
    dom = F.dayofmonth(d)
    is_last = d == F.last_day(d)

    def flag(cond: Column) -> Column:
        return cond.cast("int")

    return df.select(
        "*",
        F.weekday(d).alias("day_of_week"),
        m.alias("month"),
        F.weekofyear(d).alias("iso_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.quarter(d).alias("quarter"),
        flag(dom == 1).alias("is_month_start"),
        flag(is_last).alias("is_month_end"),
        flag((dom == 1) & (m % 3 == 1)).alias("is_quarter_start"),
        flag(is_last & (m % 3 == 0)).alias("is_quarter_end"),
        flag((dom == 1) & (m == 1)).alias("is_year_start"),
        flag((dom == 31) & (m == 12)).alias("is_year_end"),
        F.floor((m % 12) / 3).cast("int").alias("season"),
    )


def split_day_flag(df: DataFrame, splits: DataFrame) -> DataFrame:
    """``is_split_day`` = 1 on a date for which the ticker has a corporate action."""
    days = splits.select("ticker", "date").distinct().withColumn("is_split_day", F.lit(1))
    return df.join(days, ["ticker", "date"], "left") \
        .withColumn("is_split_day", F.coalesce(F.col("is_split_day"), F.lit(0))).select(*df.columns, "is_split_day")


def rate_change(df: DataFrame, missing: float = -1.0) -> DataFrame:
    """Change of the policy rate against the ticker's previous bar; 0 when either
    side is the missing marker or on the first bar."""
    r = F.col("cbr_rate")
    valid = F.when(r != missing, r)
    diff = F.coalesce(valid - _prev(valid), F.lit(0.0))
    return df.select("*", diff.alias("rate_change")).withColumn(
        "rate_changed", (F.col("rate_change") != 0).cast("int"))


# ---------------------------------------------------------------- all families at once

# Statistics that the families above take from the table where it holds them.
TRAILING = sorted({
    *[("close", "mean", n) for n in (*SMA_PERIODS, 20)], *[("close", "std", n) for n in (*STAT_PERIODS, 20)],
    ("close", "pop_std", 20), ("close", "slope", 20),
    *[(column, kind, n) for column, kind in (("low", "min"), ("high", "max")) for n in (14, *WILLIAMS_PERIODS)],
    *[(column, "mean", n) for column in ("volume", "_turnover", "obv") for n in VOLUME_PERIODS], *[("obv", "std", n) for n in VOLUME_PERIODS],
    ("_up_vol", "mean", 20), ("_down_vol", "mean", 20),
    *[("log_ret", kind, n) for kind in ("skew", "kurt") for n in STAT_PERIODS], ("log_ret", "std", 20), ("log_ret", "halves", 10),
    *[("log_ret", kind, n) for kind in ("mean", "std") for n in MOMENTUM_PERIODS],
    ("_tp", "mean", 20), ("_tp", "mad", 20), ("_pos", "sum", 14), ("_neg", "sum", 14), ("pvt", "mean", 50), ("pvt", "std", 50),
})


def trailing_inputs(bars: DataFrame) -> DataFrame:
    """Add the columns that ``TRAILING`` refers to."""
    c, o, h, l, v = _bar_cols()
    tp = (h + l + c) / 3
    obv_term, up_vol, down_vol = _volume_terms()
    pos, neg = _flows(tp)
    terms = bars.select("*", (c * v).alias("_turnover"), obv_term.alias("_obv_term"), up_vol.alias("_up_vol"), down_vol.alias("_down_vol"),
                        F.ln(F.try_divide(c, _prev(c))).alias("log_ret"), tp.alias("_tp"), pos.alias("_pos"), neg.alias("_neg"),
                        _trend_term().alias("_pvt_term"))
    return terms.select("*", _running(F.col("_obv_term")).alias("obv"), _running(F.col("_pvt_term")).alias("pvt"))
