"""Recursive series operators that no bounded window frame can express.

Exponential and Wilder smoothing, the volume oscillator, Kaufman's adaptive
average and the symmetric CUSUM filter each carry state from one bar to the
next.  They run as one grouped-map kernel: the panel is shuffled by ticker,
each ticker's history arrives in a task as an Arrow batch, is sorted by date,
and every requested output is computed in a single pass over NumPy arrays.
A daily history is bounded by the calendar (about 252 rows a year), so a
group stays small however many tickers or executors there are.

Conventions: EMA(n) is NULL until the n-th non-null input, equals the mean of
the first n non-null inputs there, then follows ``y += a (x - y)`` with
``a = 2 / (n + 1)``; a NULL input keeps the previous value.  RMA(n) is the
same with ``a = 1 / n`` (Wilder).
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barwise.functions.shipping import ship_by_value
from barwise.functions.windows import trailing_name
from barwise.operators.trailing import trailing

EPS = 1e-9


# ---------------------------------------------------------------- NumPy kernels

def ema(x: np.ndarray, n: int, alpha: float | None = None) -> np.ndarray:
    a = 2.0 / (n + 1) if alpha is None else alpha
    out = np.full(len(x), np.nan)
    idx = np.flatnonzero(~np.isnan(x))
    if len(idx) < n:
        return out
    start = idx[n - 1]
    y = float(np.mean(x[idx[:n]]))
    out[start] = y
    for i in range(start + 1, len(x)):
        xi = x[i]
        if xi == xi:
            y += a * (xi - y)
        out[i] = y
    return out


def rma(x: np.ndarray, n: int) -> np.ndarray:
    return ema(x, n, alpha=1.0 / n)


def _div(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        out = a / b
    out[~np.isfinite(out)] = np.nan
    return out


def _shift(x: np.ndarray, k: int = 1) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if k < len(x):
        out[k:] = x[:-k]
    return out


def true_range(h: np.ndarray, lo: np.ndarray, c: np.ndarray) -> np.ndarray:
    pc = _shift(c)
    tr = np.fmax(np.fmax(h - lo, np.abs(h - pc)), np.abs(lo - pc))
    if len(tr):
        tr[0] = h[0] - lo[0]
    return tr


def kama(c: np.ndarray, n: int = 30, fast: int = 2, slow: int = 30) -> np.ndarray:
    """Kaufman adaptive moving average over the non-null closes, seeded with the n-th close."""
    out = np.full(len(c), np.nan)
    idx = np.flatnonzero(~np.isnan(c))
    x = c[idx]
    if len(x) < n:
        return out
    fast_sc, slow_sc = 2.0 / (fast + 1), 2.0 / (slow + 1)
    vals = np.full(len(x), np.nan)
    vals[n - 1] = x[n - 1]
    step = np.abs(np.diff(x, prepend=np.nan))
    y = x[n - 1]
    for t in range(n, len(x)):
        noise = np.sum(step[t - n + 1:t + 1])
        er = abs(x[t] - x[t - n]) / noise if noise != 0 else 0.0
        sc = (er * (fast_sc - slow_sc) + slow_sc) ** 2
        y = y + sc * (x[t] - y)
        vals[t] = y
    out[idx] = vals
    return out


def cusum(c: np.ndarray, h: float = 0.005) -> np.ndarray:
    """Symmetric CUSUM filter on simple returns: +1/-1 where a cumulative move
    since the last event exceeds ``h``; an event resets both sums."""
    r = _div(c, _shift(c)) - 1
    out = np.zeros(len(c), dtype=np.int32)
    up = down = 0.0
    for i in range(1, len(c)):
        ri = r[i]
        if ri != ri:
            continue
        up = max(0.0, up + ri)
        down = min(0.0, down + ri)
        if up > h:
            out[i], up, down = 1, 0.0, 0.0
        elif down < -h:
            out[i], up, down = -1, 0.0, 0.0
    return out


# ---------------------------------------------------------------- named outputs

INT_OUTPUTS = {"macd_state", "macd_hist_rising", "cusum_event"}


class _Series:
    """Lazily computed, memoised outputs of one ticker's history."""

    def __init__(self, pdf: pd.DataFrame, cusum_threshold: float):
        self.o = pdf["open"].to_numpy(dtype=float) if "open" in pdf else None
        self.h = pdf["high"].to_numpy(dtype=float) if "high" in pdf else None
        self.l = pdf["low"].to_numpy(dtype=float) if "low" in pdf else None
        self.c = pdf["close"].to_numpy(dtype=float)
        self.v = pdf["volume"].to_numpy(dtype=float) if "volume" in pdf else None
        self.h_cusum = cusum_threshold
        self.memo: dict[str, np.ndarray] = {}

    def get(self, name: str) -> np.ndarray:
        if name not in self.memo:
            self.memo[name] = self._compute(name)
        return self.memo[name]

    def _compute(self, name: str) -> np.ndarray:
        c = self.c
        m = re.fullmatch(r"(ema|close_to_ema|rsi|atr|vema)_(\d+)", name)
        if m:
            kind, n = m.group(1), int(m.group(2))
            if kind == "ema":
                return ema(c, n)
            if kind == "vema":
                return ema(self.v, n)
            if kind == "close_to_ema":
                e = self.get(f"ema_{n}")
                return (c - e) / (e + EPS)
            if kind == "atr":
                return rma(true_range(self.h, self.l, c), n)
            d = c - _shift(c)
            gain = np.where(np.isnan(d), np.nan, np.maximum(d, 0.0))
            loss = np.where(np.isnan(d), np.nan, np.maximum(-d, 0.0))
            g, lo = rma(gain, n), rma(loss, n)
            return _div(100.0 * g, g + lo)
        if name == "macd":
            return self.get("ema_12") - self.get("ema_26")
        if name == "macd_signal":
            return ema(self.get("macd"), 9)
        if name == "macd_hist":
            return self.get("macd") - self.get("macd_signal")
        if name == "macd_state":
            with np.errstate(invalid="ignore"):
                return np.where(self.get("macd") > self.get("macd_signal"), 1, -1).astype(np.int32)
        if name == "macd_hist_rising":
            hist = self.get("macd_hist")
            with np.errstate(invalid="ignore"):
                return (hist > _shift(hist)).astype(np.int32)
        if name == "pvo":
            slow = self.get("vema_26")
            return _div(100.0 * (self.get("vema_12") - slow), slow)
        if name == "pvo_signal":
            return ema(self.get("pvo"), 9)
        if name == "pvo_hist":
            return self.get("pvo") - self.get("pvo_signal")
        m = re.fullmatch(r"(plus_dm|minus_dm|plus_di|minus_di|dx|adx|adx_strength)_(\d+)", name)
        if m:
            kind, n = m.group(1), int(m.group(2))
            if kind in ("plus_dm", "minus_dm"):
                up = self.h - _shift(self.h)
                dn = _shift(self.l) - self.l
                with np.errstate(invalid="ignore"):
                    if kind == "plus_dm":
                        return np.where((up > dn) & (up > 0), up, 0.0)
                    return np.where((dn > up) & (dn > 0), dn, 0.0)
            if kind in ("plus_di", "minus_di"):
                dm = self.get(("plus_dm_" if kind == "plus_di" else "minus_dm_") + str(n))
                return _div(100.0 * rma(dm, n), self.get(f"atr_{n}"))
            if kind == "dx":
                p, q = self.get(f"plus_di_{n}"), self.get(f"minus_di_{n}")
                return _div(100.0 * np.abs(p - q), p + q)
            if kind == "adx":
                return rma(self.get(f"dx_{n}"), n)
            adx = self.get(f"adx_{n}")
            with np.errstate(invalid="ignore"):
                return np.where(self.get(f"plus_di_{n}") > self.get(f"minus_di_{n}"), adx, -adx)
        m = re.fullmatch(r"(kama|close_to_kama)_(\d+)", name)
        if m:
            n = int(m.group(2))
            if m.group(1) == "kama":
                return kama(c, n)
            k = self.get(f"kama_{n}")
            return (c - k) / (k + EPS)
        if name == "cusum_event":
            return cusum(c, self.h_cusum)
        raise ValueError(f"unknown series output {name!r}")


def compute_outputs(pdf: pd.DataFrame, outputs: list[str], cusum_threshold: float = 0.005) -> dict[str, np.ndarray]:
    s = _Series(pdf, cusum_threshold)
    return {name: s.get(name) for name in outputs}


def series_kernel(bars: DataFrame, outputs: list[str], keep: list[str] | None = None, key: str = "ticker",
                  order: str = "date", cusum_threshold: float = 0.005, statistics: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """Run the recursive operators named in ``outputs`` for every series.

    Returns ``key, order``, the ``keep`` columns unchanged and one column per
    output.  Only the price columns the outputs need travel to Python.  ``statistics`` are
    trailing ones, ``(column, statistic, rows)``, added under their ``trailing_name``.
    """
    ship_by_value(sys.modules[__name__])
    keep = list(keep or [])
    prices = [x for x in ("open", "high", "low", "close", "volume") if x in bars.columns]
    past = {trailing_name(*one): one for one in statistics or []}
    inputs = list(dict.fromkeys([key, order, *prices, *keep, *(column for column, _, _ in past.values())]))
    fields = {f.name: f for f in bars.schema.fields}
    out_schema = T.StructType(
        [fields[key], fields[order], *[fields[k] for k in keep]]
        + [T.StructField(o, T.IntegerType() if o in INT_OUTPUTS else T.DoubleType()) for o in [*outputs, *past]]
    )
    cols = [key, order, *keep]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        res = compute_outputs(pdf, outputs, cusum_threshold)
        res |= {name: trailing(pdf[column].to_numpy(dtype=float), statistic, n) for name, (column, statistic, n) in past.items()}
        for name, arr in res.items():
            if name in INT_OUTPUTS:
                res[name] = arr.astype(np.int32)
            else:
                res[name] = arr = np.asarray(arr, dtype=float)
                arr[~np.isfinite(arr)] = np.nan
        return pd.concat([pdf[cols], pd.DataFrame(res, index=pdf.index)], axis=1)

    return bars.select(*inputs).groupBy(key).applyInPandas(run, out_schema)
