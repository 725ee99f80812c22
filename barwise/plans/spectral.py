"""Spectral and decomposition features of 128-close segments taken every fifth bar,
and rolling ARIMA forecasts of the close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import forecast as fc
from barwise.operators import spectral as sp
from barwise.plans import panel
from barwise.plans.panel import NORMALIZED_SQL


def fft_features(spark: SparkSession, root: str) -> DataFrame:
    return sp.fft_features(panel.normalized(spark, root))


def wavelet_features(spark: SparkSession, root: str) -> DataFrame:
    return sp.wavelet_features(panel.normalized(spark, root))


def stl_features(spark: SparkSession, root: str) -> DataFrame:
    return sp.stl_features(panel.normalized(spark, root))


def rolling_arima_forecast(spark: SparkSession, root: str) -> DataFrame:
    return fc.rolling_arima_forecast(panel.normalized(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Whether the forecasts of each ticker beat its last known price, by horizon."""
    return fc.forecast_accuracy(fc.price_forecasts(panel.normalized(spark, root)))


# ---------------------------------------------------------------- DuckDB statements of the same results

_MAGS = ", ".join(
    f"sqrt(pow(sum(close * cos(2 * pi() * {k} * t / 128)), 2) + pow(sum(close * sin(2 * pi() * {k} * t / 128)), 2))"
    f" AS m{k}" for k in range(10))

FFT_FEATURES_SQL = f"""
WITH n AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS rn
           FROM ({NORMALIZED_SQL})),
s AS (SELECT ticker, date, rn FROM n WHERE rn >= 128 AND (rn - 128) % 5 = 0),
j AS (SELECT s.ticker, s.date, n.close, n.rn - (s.rn - 128) AS t
      FROM s JOIN n ON n.ticker = s.ticker AND n.rn BETWEEN s.rn - 128 AND s.rn - 1),
m AS (SELECT ticker, date, count(close) AS c, {_MAGS} FROM j GROUP BY ticker, date)
SELECT ticker, date, {", ".join(f"CASE WHEN c = 128 THEN m{k} END AS fft_mag_{k}" for k in range(10))} FROM m
"""
