"""Trailing statistics from a ticker's whole history equal those of window frames."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.functions import windows as W
from barwise.operators import features as fx
from barwise.operators.recursive import series_kernel

FAMILIES = (fx.moving_averages, fx.range_oscillators, fx.bollinger, fx.volume_features, fx.candle_features, fx.return_statistics,
            fx.flow_indicators, fx.momentum_features)


@pytest.fixture(scope="module")
def bars(spark):
    rng, rows = np.random.default_rng(5), []
    for ticker in "AB":
        close = 100 * np.exp(rng.normal(0, 0.02, 230).cumsum())
        close[40:75] = close[40]
        close = close.tolist()
        for day, c in enumerate(close):
            rows.append((ticker, day, c, c * 1.01, c * 0.98, None if day == 120 else c, float(rng.integers(1, 1000))))
    frame = spark.createDataFrame(rows, "ticker string, day int, open double, high double, low double, close double, volume double")
    return frame.select("ticker", F.date_add(F.lit("2020-01-01"), F.col("day")).alias("date"), "open", "high", "low", "close", "volume")


def test_families_give_the_same_values_from_held_statistics(bars):
    held = series_kernel(fx.trailing_inputs(bars), [], keep=bars.columns[2:], statistics=fx.TRAILING)
    held = held.select(*bars.columns, F.struct(*[W.trailing_name(*one) for one in fx.TRAILING]).alias(W.HELD))
    for family in FAMILIES:
        asked = family(held)
        # No family goes through long frames of rows again.
        assert not re.search(r"RowFrame, -\d+, currentrow", asked._jdf.queryExecution().optimizedPlan().toString()), family.__name__
        wanted, found = (df.drop(W.HELD).orderBy("ticker", "date").toPandas() for df in (family(bars), asked))
        assert list(wanted.columns) == list(found.columns)
        for name in wanted.columns[2:]:
            a, b = wanted[name].to_numpy(float), found[name].to_numpy(float)
            assert np.allclose(a, b, rtol=1e-7, atol=1e-7, equal_nan=True), (family.__name__, name)
