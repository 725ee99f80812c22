"""Spectral features of trailing close segments.

Every selected bar gets the ``length`` closes before it (not including it) as
one array built by a bounded window frame.  Fourier magnitudes are JVM-side
array expressions; the wavelet and seasonal-trend kernels are vectorised NumPy
over an Arrow batch of segments, so Python sees whole batches, never rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.shipping import ship_by_value
from barwise.functions.windows import spread

SEGMENT = 128
STEP = 5


def segments(bars: DataFrame, length: int = SEGMENT, step: int = STEP, value: str = "close") -> DataFrame:
    """``ticker, date, seg``: for rows ``length, length + step, ...`` of each ticker
    (numbered from 0), the ``length`` values before the row; NULL when any is missing."""
    order = Window.partitionBy("ticker").orderBy("date")
    frame = order.rowsBetween(-length, -1)
    rn = F.row_number().over(order) - 1
    full = (F.count(value).over(frame) == length)
    seg = F.when(full, F.collect_list(value).over(frame))
    return (spread(bars.select("ticker", "date", value), "ticker").select("ticker", "date", rn.alias("_rn"), seg.alias("seg"))
            .filter((F.col("_rn") >= length) & ((F.col("_rn") - length) % step == 0))
            .drop("_rn"))


def dft_magnitude(seg: Column, k: int, length: int = SEGMENT) -> Column:
    """``|sum_t x_t exp(-2 pi i k t / length)|``, unnormalised."""
    w = 2.0 * math.pi * k / length
    re = F.aggregate(F.transform(seg, lambda x, t: x * F.cos(F.lit(w) * t)), F.lit(0.0), lambda a, v: a + v)
    im = F.aggregate(F.transform(seg, lambda x, t: x * F.sin(F.lit(w) * t)), F.lit(0.0), lambda a, v: a + v)
    return F.sqrt(re * re + im * im)


def fft_features(bars: DataFrame, bins: int = 10, length: int = SEGMENT, step: int = STEP) -> DataFrame:
    segs = segments(bars, length, step)
    return segs.select("ticker", "date", *[dft_magnitude(F.col("seg"), k, length).alias(f"fft_mag_{k}")
                                           for k in range(bins)])


# Daubechies 4 (eight-tap) decomposition low-pass filter, in filter order.
DB4_LOW = np.array([-0.010597401784997278, 0.032883011666982945, 0.030841381835986965, -0.18703481171888114,
                    -0.02798376941698385, 0.6308807679295904, 0.7148465705525415, 0.23037781330885523])
# The matching high-pass filter: the low-pass reversed with alternating signs.
DB4_HIGH = np.array([(-1) ** (k + 1) * c for k, c in enumerate(DB4_LOW[::-1])])

WAVELET_BANDS = ["a3", "d3", "d2", "d1"]
WAVELET_COLUMNS = [f"wavelet_{band}_{stat}" for band in WAVELET_BANDS for stat in ("energy", "std", "mean")]


def _dwt_step(x: np.ndarray):
    """One analysis step over the rows of ``x`` (batch x length), mirrored at both ends."""
    n, taps = x.shape[1], len(DB4_LOW)
    idx = 2 * np.arange((n + taps - 1) // 2)[:, None] + 1 - np.arange(taps)
    idx = np.where(idx < 0, -1 - idx, np.where(idx >= n, 2 * n - 1 - idx, idx))
    win = x[:, idx]
    return win @ DB4_LOW, win @ DB4_HIGH


def wavelet_stats(segs: np.ndarray, levels: int = 3) -> np.ndarray:
    """Energy, population std and mean of the approximation and each detail band."""
    approx, details = segs, []
    for _ in range(levels):
        approx, d = _dwt_step(approx)
        details.append(d)
    bands = [approx] + details[::-1]
    cols = []
    for b in bands:
        cols += [np.sum(b * b, axis=1), np.std(b, axis=1), np.mean(b, axis=1)]
    return np.stack(cols, axis=1)


def _wavelet_batch(seg: pd.Series) -> pd.DataFrame:
    out = np.full((len(seg), len(WAVELET_COLUMNS)), np.nan)
    ok = seg.notna().to_numpy()
    if ok.any():
        out[ok] = wavelet_stats(np.stack([np.asarray(s, dtype=float) for s in seg[ok]]))
    return pd.DataFrame(out, columns=WAVELET_COLUMNS)


def wavelet_features(bars: DataFrame, length: int = SEGMENT, step: int = STEP) -> DataFrame:
    ship_by_value(sys.modules[__name__])
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in WAVELET_COLUMNS])
    udf = F.pandas_udf(_wavelet_batch, schema)
    return (segments(bars, length, step).select("ticker", "date", udf("seg").alias("w"))
            .select("ticker", "date", "w.*"))


# ---------------------------------------------------------------- seasonal-trend decomposition

STL_COLUMNS = ["stl_trend", "stl_seasonal", "stl_resid"]


def _loess(y: np.ndarray, w: np.ndarray, span: int, at: np.ndarray | None = None) -> np.ndarray:
    """Locally linear tricube-weighted fit of each row of ``y`` (observed at
    0..n-1) evaluated at positions ``at`` (default: every observation).  Where no
    observation in reach has weight, the nearest one stands for the fit."""
    n = y.shape[1]
    t = np.arange(n, dtype=float)
    at = t if at is None else np.asarray(at, dtype=float)
    dist = np.abs(t[:, None] - at)
    reach = np.maximum(np.sort(dist, axis=0)[min(span, n) - 1] + max(0.0, (span - n) / 2.0), 1e-12)
    # One column of weights for each position; all sums of a fit are products with them.
    k = np.where(dist < reach, (1 - (dist / reach) ** 3) ** 3, 0.0)
    kt, wy = k * t[:, None], w * y
    sw, st, stt = w @ k, w @ kt, w @ (kt * t[:, None])
    sy, sty = wy @ k, wy @ kt
    den = sw * stt - st * st
    ok = np.abs(den) > 1e-12 * np.maximum(sw * stt, 1e-300)
    slope = np.where(ok, (sw * sty - st * sy) / np.where(ok, den, 1.0), 0.0)
    fit = (sy - slope * st) / np.where(sw > 0, sw, 1.0) + slope * at
    return np.where(sw > 0, fit, y[:, np.clip(at, 0, n - 1).astype(int)])


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.pad(x, ((0, 0), (1, 0))), axis=1)
    return (c[:, k:] - c[:, :-k]) / k


def stl_decompose(y: np.ndarray, period: int = 14, robust_iter: int = 15, inner_iter: int = 2):
    """Robust seasonal-trend decomposition by LOESS of a batch of equal-length series.

    Inner loop: smooth each cycle-subseries of the detrended series (extended
    by one period at both ends), remove its low-pass part (moving averages of
    period, period and 3, then LOESS), and smooth the deseasonalised series for
    the trend.  Outer loop: bisquare robustness weights from the residuals.
    Spans are the usual defaults: seasonal 7, trend the next odd integer above
    1.5 period / (1 - 1.5/7), low-pass the next odd integer above period.
    """
    b, n = y.shape
    ns = 7
    nt = int(math.ceil(1.5 * period / (1 - 1.5 / ns)))
    nt += 1 - nt % 2
    nl = period + 1 - period % 2
    trend = np.zeros_like(y)
    rw = np.ones_like(y)
    seasonal = np.zeros_like(y)
    for _ in range(robust_iter + 1):
        for _ in range(inner_iter):
            detr = y - trend
            ext = np.zeros((b, n + 2 * period))
            for p in range(period):
                idx = np.arange(p, n, period)
                m = len(idx)
                fit = _loess(detr[:, idx], rw[:, idx], ns, at=np.arange(-1, m + 1))
                ext[:, p + period * np.arange(m + 2)] = fit
            low = _moving_average(_moving_average(_moving_average(ext, period), period), 3)
            low = _loess(low, np.ones((1, n)), nl)
            seasonal = ext[:, period:period + n] - low
            trend = _loess(y - seasonal, rw, nt)
        resid = y - trend - seasonal
        h = 6 * np.median(np.abs(resid), axis=1, keepdims=True)
        u = np.clip(np.abs(resid) / np.where(h > 0, h, 1.0), 0.0, 1.0)
        # Reweighting a fit that is all but exact would only amplify rounding errors.
        rw = np.where(h > 6e-4 * np.ptp(y, axis=1, keepdims=True), (1 - u ** 2) ** 2, rw)
    return trend, seasonal, y - trend - seasonal


def _stl_batch(seg: pd.Series) -> pd.DataFrame:
    out = np.full((len(seg), 3), np.nan)
    ok = seg.notna().to_numpy()
    if ok.any():
        y = np.stack([np.asarray(s, dtype=float) for s in seg[ok]])
        trend, seasonal, resid = stl_decompose(y)
        out[ok] = np.stack([trend[:, -1], seasonal[:, -1], resid[:, -1]], axis=1)
    return pd.DataFrame(out, columns=STL_COLUMNS)


def stl_features(bars: DataFrame, length: int = SEGMENT, step: int = STEP) -> DataFrame:
    ship_by_value(sys.modules[__name__])
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in STL_COLUMNS])
    udf = F.pandas_udf(_stl_batch, schema)
    return (segments(bars, length, step).select("ticker", "date", udf("seg").alias("s"))
            .select("ticker", "date", "s.*"))
