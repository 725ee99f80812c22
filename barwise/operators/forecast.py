"""Rolling ARIMA(1,1,1) forecasts of the close.

Every bar gets the ``length`` closes before it, as a view of its ticker's
history.  The model is refitted per bar: an ARMA(1,1) without constant
on the first differences, estimated by conditional least squares with
Gauss-Newton steps.  The fit is vectorised over a batch of windows, so
the recursion runs once per time step for the whole batch, not once per bar.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.shipping import ship_by_value
from barwise.functions.windows import spread

HISTORY = 252
HORIZONS = (1, 3, 5)
FORECAST_COLUMNS = [f"arima_fcst_{h}" for h in HORIZONS]
BOUND = 0.99
# Windows that are fitted at once: a fit holds some twenty arrays as large as its windows.
FIT_ROWS = 500
# Standard deviations on either side of a forecast that hold 95 % of a normal distribution.
HALF_WIDTH = 1.959964


def _smoothed(shocks: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """``x[t] = shocks[t] - theta * x[t - 1]`` from ``x = 0``, for all columns at once."""
    x, last = np.empty_like(shocks), np.zeros_like(theta)
    for shock, out in zip(shocks, x):
        np.multiply(theta, last, out=out)
        last = np.subtract(shock, out, out=out)
    return x


def _residuals(d: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Residuals and their derivatives in phi and theta (time x batch)."""
    e = _smoothed(d[1:] - phi * d[:-1], theta)
    before = np.concatenate((np.zeros((1, d.shape[1])), e[:-1]))
    return e, _smoothed(-d[:-1], theta), _smoothed(-before, theta)


def fit_arma11(d: np.ndarray, steps: int = 25):
    """Conditional-least-squares ARMA(1,1) coefficients and residuals of each row of ``d``.

    Inside, time runs along the first axis, so each step of the recursion reads neighbouring values.
    """
    b = d.shape[0]
    d = np.ascontiguousarray(d.T)
    phi = np.zeros(b)
    theta = np.zeros(b)
    lam = np.full(b, 1e-3)
    e, jp, jt = _residuals(d, phi, theta)
    sse = _dot(e, e)
    for _ in range(steps):
        a11 = _dot(jp, jp) * (1 + lam)
        a22 = _dot(jt, jt) * (1 + lam)
        a12 = _dot(jp, jt)
        g1 = _dot(jp, e)
        g2 = _dot(jt, e)
        det = a11 * a22 - a12 * a12
        ok = np.abs(det) > 1e-300
        safe = np.where(ok, det, 1.0)
        s1 = np.where(ok, -(a22 * g1 - a12 * g2) / safe, 0.0)
        s2 = np.where(ok, -(a11 * g2 - a12 * g1) / safe, 0.0)
        new_phi = np.clip(phi + s1, -BOUND, BOUND)
        new_theta = np.clip(theta + s2, -BOUND, BOUND)
        found = _residuals(d, new_phi, new_theta)
        nsse = _dot(found[0], found[0])
        better = nsse < sse
        phi = np.where(better, new_phi, phi)
        theta = np.where(better, new_theta, theta)
        lam = np.where(better, lam / 10, lam * 10)
        sse = np.where(better, nsse, sse)
        for held, new in zip((e, jp, jt), found):
            np.copyto(held, new, where=better)
    return phi, theta, np.ascontiguousarray(e.T)


def _dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Sum of the products in each column."""
    return _column_sums(x * y)


def _column_sums(x: np.ndarray) -> np.ndarray:
    """Sums over time, added up in halves and eights: rounding stays as small as in the sum of one series by itself."""
    n = len(x)
    if n > 128:
        half = n // 2 - n // 2 % 8
        return _column_sums(x[:half]) + _column_sums(x[half:])
    whole = n - n % 8
    total = np.zeros(x.shape[1])
    if whole:
        r = x[:whole].reshape(-1, 8, x.shape[1]).sum(axis=0)
        total = ((r[0] + r[1]) + (r[2] + r[3])) + ((r[4] + r[5]) + (r[6] + r[7]))
    for row in x[whole:]:
        total = total + row
    return total


def arima111_forecast(closes: np.ndarray, horizons=HORIZONS) -> tuple[np.ndarray, np.ndarray]:
    """Prices that an ARIMA(1,1,1) expects ``h`` bars after the last close, and their standard errors.

    The error ``h`` bars ahead adds up the shocks of all bars until then; a shock moves
    the price of its own bar by 1 and that of the ``j``-th next one by
    ``1 + (phi + theta) * (1 + phi + ... + phi^(j-1))``.
    """
    d = np.diff(closes, axis=1)
    phi, theta, e = fit_arma11(d)
    step = phi * d[:, -1] + theta * e[:, -1]
    level, moved, change = closes[:, -1], np.ones(len(d)), phi + theta
    variance = np.zeros(len(d))
    levels, errors = [], []
    for _ in range(max(horizons)):
        level = level + step
        step = phi * step
        variance = variance + moved ** 2
        moved = moved + change
        change = phi * change
        levels.append(level)
        errors.append(np.sqrt(variance * (e * e).mean(axis=1)))
    chosen = [h - 1 for h in horizons]
    return np.stack(levels, axis=1)[:, chosen], np.stack(errors, axis=1)[:, chosen]


_FORECAST = T.StructType([T.StructField("price", T.ArrayType(T.DoubleType())), T.StructField("error", T.ArrayType(T.DoubleType())),
                          T.StructField("failed", T.IntegerType())])


def _forecast_batch(seg: pd.Series) -> pd.DataFrame:
    found = {name: np.full(len(seg), None, dtype=object) for name in _FORECAST.names}
    known = np.flatnonzero(seg.notna())
    for start in range(0, len(known), FIT_ROWS):
        ok = known[start:start + FIT_ROWS]
        closes = np.stack([np.asarray(s, dtype=float) for s in seg.iloc[ok]])
        with np.errstate(all="ignore"):
            price, error = arima111_forecast(closes)
        failed = ~(np.isfinite(price) & np.isfinite(error)).all(axis=1)
        price[failed], error[failed] = closes[failed, -1:], 0.0
        for i, row in zip(ok, zip(price, error, failed)):
            found["price"][i], found["error"][i], found["failed"][i] = row[0], row[1], int(row[2])
    return pd.DataFrame(found)


def price_forecasts(bars: DataFrame, length: int = HISTORY) -> DataFrame:
    """Bars with ``last``, the close before each, and the forecast ``f`` made at that point.

    ``f`` holds the expected ``price`` and its standard ``error`` for each horizon.  The model
    is fitted on the ``length`` closes before the bar; ``f`` is NULL until there are so many or
    when one of them is missing.  A fit without a finite answer is marked as ``failed`` and
    expects the last close.
    """
    ship_by_value(sys.modules[__name__])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", kind="stable", ignore_index=True)
        closes = rows["close"].to_numpy(dtype=float)
        found = rows.assign(last=np.nan, price=None, error=None, failed=None)
        if len(closes) > length:
            # Windows are views of the one history; only those that are being fitted exist as copies.
            windows = sliding_window_view(closes[:-1], length)
            whole = ~np.isnan(windows).any(axis=1)
            fits = _forecast_batch(pd.Series([window if ok else None for window, ok in zip(windows, whole)], dtype=object))
            found.loc[length:, "last"] = np.where(whole, windows[:, -1], np.nan)
            for name in _FORECAST.names:
                found[name] = pd.Series([None] * length + fits[name].tolist(), dtype=object)
        return found

    bars = bars.select("ticker", "date", "close")
    schema = T.StructType([*bars.schema.fields, T.StructField("last", T.DoubleType()), *_FORECAST.fields])
    fitted = spread(bars, "ticker").groupBy("ticker").applyInPandas(run, schema)
    return fitted.select("ticker", "date", "close", "last", F.when(F.col("failed").isNotNull(), F.struct(*_FORECAST.names)).alias("f"))


def rolling_arima_forecast(bars: DataFrame, length: int = HISTORY) -> DataFrame:
    """``ticker, date`` and the 1, 3 and 5-bar forecasts per bar, as percent changes from its close.

    ``arima_width_*`` is the width of the 95 % interval as a share of the forecast price and
    ``arima_failed`` marks fits that fell back on the last close.  All are NULL without a fit.
    """
    price, error = F.col("f.price"), F.col("f.error")
    return price_forecasts(bars, length).select(
        "ticker", "date", *[(F.try_divide(price[i], "close") * 100 - 100).alias(name) for i, name in enumerate(FORECAST_COLUMNS)],
        *[F.when(price[i] == 0, 0.0).otherwise(F.try_divide(2 * HALF_WIDTH * error[i], price[i])).alias(f"arima_width_{h}")
          for i, h in enumerate(HORIZONS)], F.col("f.failed").alias("arima_failed"))


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Mean error of the forecasts against that of the last close, and how often the 95 % interval holds.

    ``forecasts`` comes from ``price_forecasts``.  A forecast for horizon ``h`` made before a
    bar is a price of the ``h``-th bar from there, that bar included; without a close there, it
    doesn't count.  Errors are percentages of the actual close; ``coverage`` leaves failed fits out.
    """
    ahead = Window.partitionBy("ticker").orderBy("date")
    sides = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lead("close", h - 1).over(ahead).alias("actual"),
                               F.col("f.price")[i].alias("price"), F.col("f.error")[i].alias("error")) for i, h in enumerate(HORIZONS)])
    rows = (forecasts.select("ticker", "last", "f", sides.alias("sides")).where("f is not null")
            .select("ticker", "last", "f.failed", F.explode("sides").alias("s")).select("ticker", "last", "failed", "s.*")
            .where("actual <> 0"))
    miss, fitted = F.abs(F.col("price") - F.col("actual")), F.col("failed") == 0
    return rows.groupBy("ticker", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~fitted).alias("failed"),
        F.avg(100 * F.abs(F.col("last") - F.col("actual")) / F.col("actual")).alias("naive_error"),
        F.avg(100 * miss / F.col("actual")).alias("model_error"),
        F.avg(F.when(fitted, (miss <= HALF_WIDTH * F.col("error")).cast("double"))).alias("coverage"))
