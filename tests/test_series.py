"""Functions over series and windows, signal checks, ranked areas and saved models."""

import datetime
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import clean, models, strategy

DAYS = [datetime.date(2024, 1, 1) + datetime.timedelta(days=i) for i in range(400)]


def bars_of(spark, **closes):
    rows = [(ticker, day, close) for ticker, values in closes.items() for day, close in zip(DAYS, values)]
    return spark.createDataFrame(rows, "ticker string, date date, close double").repartition(3)


def test_a_window_starts_at_the_next_bar_however_late(spark):
    days = [datetime.date(2024, 2, 1), datetime.date(2024, 9, 20), datetime.date(2024, 10, 1)]
    bars = spark.createDataFrame([("AAAA", d, 1.0) for d in days], "ticker string, date date, close double")
    assert {r.end_date for r in clean.quarter_starts(bars).collect()} == set(days)


def test_strategies_are_checked_before_a_backtest(spark):
    bars = bars_of(spark, AAAA=[1.0] * 5, BBBB=[2.0] * 5)
    first = strategy.apply_strategy("buy all", lambda df: df.where(F.col("date") == F.lit(DAYS[1])).select(
        F.col("date").alias("signal_date"), "ticker", F.lit(1).alias("signal")), bars, bars)
    assert sorted(map(tuple, first.collect())) == [("buy all", DAYS[1], t, 1) for t in ("AAAA", "BBBB")]
    with pytest.raises(ValueError, match="bad_value"):
        strategy.apply_strategy("broken", lambda df: first.select("signal_date", "ticker", F.lit(2).alias("signal")), bars, bars)
    with pytest.raises(ValueError, match="no column signal"):
        strategy.apply_strategy("unfinished", lambda df: first.select("signal_date", "ticker"), bars, bars)


def test_area_equals_counting_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(s), int(y)) for g in (1, 2) for s, y in zip(rng.integers(0, 40, 80) / 40, rng.integers(0, 2, 80))] + [(3, 0.5, 1)]
    found = {r.g: r.auc for r in models.rank_auc(spark.createDataFrame(rows, "g int, s double, y int"), ["g"], "s", "y", 7).collect()}
    for g in (1, 2):
        pos, neg = ([s for h, s, y in rows if h == g and y == kind] for kind in (1, 0))
        assert found[g] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a, b in itertools.product(pos, neg)]))
    assert found[3] is None
