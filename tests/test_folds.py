"""Sides of the walk-forward folds: the same rows as the fold table names, without moving the wide rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import models as md


@pytest.fixture(scope="module")
def rows(spark):
    frame = pd.DataFrame([(t, dt.date(2024, 1, d), float(d)) for d in range(1, 12) for t in ("b", "a", "c")], columns=["ticker", "date", "x"])
    return spark.createDataFrame(frame, "ticker string, date date, x double")


def test_sides_hold_the_rows_of_each_fold(rows):
    folds = md.walk_forward_folds(rows)
    sides = md.fold_sides(rows, folds)
    assert list(sides) == [0, 1, 2, 3, 4]
    for fold, pair in sides.items():
        for role, side in zip(("train", "test"), pair):
            named = folds.where((F.col("fold") == fold) & (F.col("role") == role)).select("ticker", "date").collect()
            assert sorted(side.select("ticker", "date").collect()) == sorted(named)


def test_sides_are_filters_without_a_shuffle(rows):
    for side in md.fold_sides(rows, md.walk_forward_folds(rows))[3]:
        plan = side._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan


def test_latest_rows_in_date_and_ticker_order(rows):
    found = md.latest_rows(rows, 4).select("date", "ticker").collect()
    assert sorted((r.date.day, r.ticker) for r in found) == [(10, "c"), (11, "a"), (11, "b"), (11, "c")]
