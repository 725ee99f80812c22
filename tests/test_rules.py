"""Rules of single operators on small rows with values worked out by hand."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.operators import aggregates, diagnostics, features, forecast, hrp, models, report
from barwise.operators.diagnostics import ADF_TAU_STAR, adf_pvalue
from barwise.operators.recursive import compute_outputs


def test_adf_branches_meet():
    assert adf_pvalue(ADF_TAU_STAR) == pytest.approx(adf_pvalue(ADF_TAU_STAR + 1e-9), abs=2e-3)


def test_first_bar_counts_as_no_directional_move():
    rising = pd.DataFrame({c: np.arange(20.0) + k for k, c in enumerate(["low", "open", "close", "high"])}).assign(volume=1.0)
    found = compute_outputs(rising, ["plus_dm_14", "minus_dm_14"])
    assert found["plus_dm_14"].tolist() == [0.0] + [1.0] * 19 and not found["minus_dm_14"].any()


def test_density_of_a_constant_column_is_null(spark):
    rows = aggregates.kernel_density(spark.createDataFrame([(2.0,)] * 5, "x double"), "x", 4).collect()
    assert len(rows) == 4 and {r.density for r in rows} == {None}


def test_wicks_need_an_open_price(spark):
    bars = spark.createDataFrame([("A", "2024-01-02", None, 5.0, 1.0, 3.0, 10)],
                                 "ticker string, date string, open double, high double, low double, close double, volume long")
    row = features.candle_features(bars).first()
    assert row.upper_wick is None and row.lower_wick is None and row.range_pct == pytest.approx(4 / 3)


def test_missing_class_has_no_probability(spark):
    from pyspark.ml.linalg import Vectors
    scored = spark.createDataFrame([(Vectors.dense(0.25, 0.75),)], ["probability"])
    row = models.class_probabilities(scored).first()
    assert (row.p_sell, row.p_hold, row.p_buy) == (0.25, 0.75, 0.0)


def test_forecast_uses_earlier_closes_only(spark):
    rows = [("A", i, 100.0 + i + (i % 3) / 10) for i in range(12)]
    changed = rows[:-1] + [("A", 11, 222.0)]
    schema = "ticker string, date int, close double"
    before, after = ({r.date: r for r in forecast.rolling_arima_forecast(spark.createDataFrame(x, schema), 10).collect()}
                     for x in (rows, changed))
    name = forecast.FORECAST_COLUMNS[0]
    assert before[9][name] is None and before[10][name] == after[10][name]
    # The forecast level is the same, only the close that it is compared with changes.
    assert (1 + before[11][name] / 100) * rows[11][2] == pytest.approx((1 + after[11][name] / 100) * 222.0)


def test_forced_exit_pays_a_fee_and_is_bought_back(spark):
    days = [f"2024-01-0{d}" for d in range(1, 5)]
    prices = spark.createDataFrame([(t, d, 10.0) for t in "AB" for d in days], "ticker string, date string, close double")
    weights = spark.createDataFrame([(days[i], t, 0.5) for i in (0, 3) for t in "AB"], "date string, ticker string, weight double")
    exits = spark.createDataFrame([("A", days[1])], "ticker string, exit_date string")
    dated = [df.withColumn(c, df[c].cast("date")) for df, c in ((weights, "date"), (prices, "date"), (exits, "exit_date"))]
    rows = hrp.held_backtest(dated[0], dated[1], fee=0.01, exits=dated[2]).orderBy("date").collect()
    assert [r.turnover for r in rows] == pytest.approx([1.0, 0.5, 0.0, 0.5])
    assert [r.ret for r in rows] == pytest.approx([-0.01, -0.005, 0.0, -0.005])


def test_trade_earns_the_bar_after_its_last_weight(spark):
    weights = spark.createDataFrame([("s", "A", d, float(d < 3)) for d in range(1, 5)],
                                    "strategy string, ticker string, date int, weight double")
    returns = spark.createDataFrame([("A", 1, 0.5), ("A", 2, 0.1), ("A", 3, 0.2), ("A", 4, 0.3)], "ticker string, date int, ret double")
    spell = report.holding_spells(weights, returns).first()
    assert (spell.start, spell.end, spell.bars, spell.is_open) == (1, 2, 2, False)
    assert spell.pnl == pytest.approx(1.1 * 1.2 - 1)


def test_held_book_goes_through_a_close_of_zero(spark):
    closes = {"A": [10.0, 0.0, 5.0, 5.0], "B": [10.0, 10.0, 10.0, 10.0], "C": [0.0, 3.0, 0.0, 3.0]}
    prices = spark.createDataFrame([(t, f"2024-01-0{i}", c) for t, row in closes.items() for i, c in enumerate(row, 1)],
                                   "ticker string, date string, close double").withColumn("date", F.col("date").cast("date"))
    weights = spark.createDataFrame([("2024-01-01", "A", 0.5), ("2024-01-01", "B", 0.5)],
                                    "date string, ticker string, weight double").withColumn("date", F.col("date").cast("date"))
    rows = hrp.held_backtest(weights, prices, fee=0.0).orderBy("date").collect()
    assert [r.growth for r in rows] == pytest.approx([1.0, 0.5, 0.75, 0.75])
    windows = prices.withColumn("end_date", F.lit("2024-01-04").cast("date"))
    assert {r.ticker for r in hrp.window_returns(windows, days=4).collect()} == {"B"}


def test_findings_are_worst_first_with_both_redundant_features(spark):
    found = diagnostics.diagnostics_report(
        spark.createDataFrame([], "feature string, label string, corr double"),
        spark.createDataFrame([("a", "b", -0.99)], "feature_a string, feature_b string, corr double"),
        spark.createDataFrame([("c", 1e-6), ("d", 1e-9)], "feature string, variance double"),
        spark.createDataFrame([], "feature string, mean_p_value double, non_stationary boolean"),
        spark.createDataFrame([], "feature string, ch_score double, multimodal boolean"),
        spark.createDataFrame([(f, 7) for f in "abcd"], "feature string, n long"))
    assert [(r.feature, r.other, r.n) for r in found.orderBy("position").collect()] == [
        ("a", "b", 7), ("b", "a", 7), ("d", None, 7), ("c", None, 7)]


def test_memory_of_the_forecasts_does_not_follow_the_batch():
    closes = 100 + np.random.default_rng(3).normal(size=(4000, 120)).cumsum(axis=1)
    batch = pd.Series(list(closes) + [None])
    tracemalloc.start()
    found = forecast._forecast_batch(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * closes.nbytes
    alone = forecast._forecast_batch(batch[3990:].reset_index(drop=True))
    assert np.array_equal(np.stack(found.price[3990:4000]), np.stack(alone.price[:10])) and found.price[4000] is None
