"""Property tests of the numeric kernels and the operators without a SQL statement."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from barwise.operators import forecast, hrp, models, quotes, spectral
from barwise.plans import diagnostics as diagnostics_plans


def test_wavelet_bands_equal_filters_over_mirrored_ends():
    x = np.random.default_rng(7).normal(size=128).cumsum()
    bands, approx = [], x
    for _ in range(3):
        mirrored = np.pad(approx, 7, mode="symmetric")
        low, high = (np.convolve(mirrored, taps)[8:14 + len(approx):2] for taps in (spectral.DB4_LOW, spectral.DB4_HIGH))
        bands, approx = [high, *bands], low
    expected = [value for band in (approx, *bands) for value in ((band ** 2).sum(), band.std(), band.mean())]
    assert np.allclose(spectral.wavelet_stats(x[None, :])[0], expected)


def test_wavelet_high_pass_kills_constants():
    assert abs(spectral.DB4_HIGH.sum()) < 1e-12
    assert math.isclose(spectral.DB4_LOW.sum(), math.sqrt(2), rel_tol=1e-12)


def test_stl_splits_a_seasonal_signal_with_a_trend():
    t = np.arange(128, dtype=float)
    season = np.sin(2 * np.pi * t / 14)
    y = (0.05 * t + season)[None, :]
    trend, seasonal, resid = spectral.stl_decompose(y)
    assert np.allclose(trend + seasonal + resid, y)
    assert np.abs(seasonal[0, 20:-20] - season[20:-20]).max() < 0.2
    assert np.abs(resid[0, 20:-20]).max() < 0.2


def test_arma_estimates_recover_the_simulated_process():
    rng = np.random.default_rng(0)
    b, n = 100, 1500
    eps = rng.normal(size=(b, n))
    d = np.zeros((b, n))
    for t in range(1, n):
        d[:, t] = 0.6 * d[:, t - 1] + eps[:, t] - 0.3 * eps[:, t - 1]
    phi, theta, _ = forecast.fit_arma11(d)
    assert abs(phi.mean() - 0.6) < 0.05 and abs(theta.mean() + 0.3) < 0.05


def test_arima_forecast_of_a_straight_line_nearly_continues_it():
    # Without a constant the AR coefficient sits at its bound just below one.
    closes = (100.0 + np.arange(252.0))[None, :]
    prices, errors = forecast.arima111_forecast(closes)
    f = 100 * (prices[0] / 351.0 - 1)
    assert np.all(errors[0] >= 0)
    linear = np.array([100 * h / 351.0 for h in (1, 3, 5)])
    assert np.all(np.diff(f) > 0) and np.allclose(f, linear, rtol=0.05)


def test_hrp_weights_are_a_portfolio():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(250, 12)) * rng.uniform(0.5, 2.0, size=12)
    w = hrp._hrp(np.cov(x, rowvar=False))
    assert np.all(w > 0) and math.isclose(w.sum(), 1.0)


def plain_linkage(d):
    """Merge the two clusters with the first closest pair until one is left."""
    clusters, merges = [[i] for i in range(len(d))], []
    while len(clusters) > 1:
        dist, a, b = min((d[i, j], i, j) for c in clusters for k in clusters if c is not k for i in c for j in k if i < j)
        left, right = sorted((next(c for c in clusters if i in c) for i in (a, b)), key=min)
        merges.append((dist, sorted(left), sorted(right)))
        clusters = [c for c in clusters if c is not left and c is not right] + [left + right]
    return merges


@pytest.mark.parametrize("seed", range(8))
def test_single_linkage_equals_plain_merging(seed):
    # Whole numbers give many ties.
    d = np.random.default_rng(seed).integers(1, 4 + 20 * (seed % 2), size=(14, 14)).astype(float)
    d = np.minimum(d, d.T)
    found = [(dist, sorted(left), sorted(right)) for dist, left, right in hrp.single_linkage(d)]
    assert found == plain_linkage(d)


def test_single_linkage_of_two_thousand_assets_takes_seconds():
    import time
    x = np.random.default_rng(1).normal(size=(250, 2000))
    start = time.monotonic()
    assert len(hrp.single_linkage(hrp.correlation_distance(np.cov(x, rowvar=False)))) == 1999
    assert time.monotonic() - start < 20


def test_forecast_errors_follow_from_the_shocks():
    # A made-up random walk: each further bar adds the same variance.
    closes = 1000 + np.random.default_rng(2).normal(size=(40, 253)).cumsum(axis=1)
    _, errors = forecast.arima111_forecast(closes)
    assert errors[:, 0].mean() == pytest.approx(1, rel=0.05)
    assert (errors[:, 1] / errors[:, 0]).mean() == pytest.approx(math.sqrt(3), rel=0.1)


def test_rolling_forecast_starts_after_its_history(spark):
    closes = np.random.default_rng(3).uniform(9, 11, 40)  # made-up prices with one gap
    rows = [("T", dt.date(2024, 1, 1) + dt.timedelta(i), None if i == 25 else float(c)) for i, c in enumerate(closes)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    found = forecast.rolling_arima_forecast(df, 20).orderBy("date").collect()
    assert [r.arima_failed for r in found] == [None] * 20 + [0] * 6 + [None] * 14
    price, error = forecast.arima111_forecast(closes[None, :20])
    assert found[20].arima_fcst_5 == pytest.approx(100 * (price[0, 2] / closes[20] - 1))
    assert found[20].arima_width_5 == pytest.approx(2 * 1.959964 * error[0, 2] / price[0, 2])


def test_forecast_accuracy_by_hand(spark):
    # Made-up forecasts: two fits, one of them failed.
    day = dt.date(2024, 1, 1)
    rows = [("T", day, 10.0, None, None), ("T", day + dt.timedelta(1), 20.0, 10.0, ([19.0, 1.0, 1.0], [1.0, 1.0, 1.0], 0)),
            ("T", day + dt.timedelta(2), 40.0, 20.0, ([20.0, 20.0, 20.0], [0.0, 0.0, 0.0], 1))]
    df = spark.createDataFrame(rows, "ticker string, date date, close double, last double, "
                                     "f struct<price: array<double>, error: array<double>, failed: int>")
    found = [tuple(r) for r in forecast.forecast_accuracy(df).collect()]
    assert found == [("T", 1, 2, 1, 50.0, pytest.approx((5 + 50) / 2), 1.0)]


def test_describe_selects_exact_quartiles(spark):
    from barwise.operators.aggregates import describe
    rng = np.random.default_rng(4)
    columns = {"wide": rng.standard_cauchy(50_000), "tied": rng.integers(0, 3, 50_000).astype(float), "same": np.ones(50_000)}
    table = pd.DataFrame(columns)
    df = spark.createDataFrame(table).withColumn("none", F.lit(None).cast("double"))
    found = {r.feature: r for r in describe(df, [*columns, "none"]).collect()}
    for name, values in columns.items():
        assert tuple(found[name])[5:8] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-12)
    assert tuple(found["none"])[1:] == (0, None, None, None, None, None, None, None)


def test_model_scorer_loads_its_model_and_scores_batches(spark):
    from barwise.operators.news import batch_model_scorer, score_articles

    def load():
        import numpy
        words = ("up", "down", "flat")  # a made-up stand-in for a language model
        return lambda texts: numpy.array([[5.0 * str(t).count(w) for w in words] for t in texts])
    texts = spark.createDataFrame([("english", "up"), ("English", "down"), ("english", None), ("french", "up")],
                                  "language string, full_text string")
    got = [r.probs for r in score_articles(texts, {"eng": batch_model_scorer(load, 2)}).collect()]
    assert got[0].positive > 0.98 and got[1].negative > 0.98
    assert got[2].neutral == pytest.approx(1 / 3) and got[3] is None


def test_cutoff_counts_by_hand(spark):
    df = spark.createDataFrame([("a", 0.5, 1), ("a", 0.95, 0), ("a", 0.1, 1), ("a", 0.2, 0)], "side string, p double, y int")
    got = {r.cutoff: tuple(r)[2:] for r in models.cutoff_counts(df, "p", "y", ["side"]).collect()}
    assert got[0.5] == (1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5)
    assert got[0.9] == (0, 1, 2, 1, 0.0, 0.0, 0.25, 0.0)


def test_missing_replies_by_hand(spark):
    from barwise.operators.news import missing_replies
    # Made-up replies, some of them broken.
    replies = {"A": ['{"articles": []}', "{"], "B": ['{"articles": [{"url"', "<html>", None], "C": ["{}", '{"articles": null}', "[]"]}
    rows = [(t, "1", "2", dt.datetime(2024, 1, 1 + i), p) for t, sent in replies.items() for i, p in enumerate(sent)]
    payloads = spark.createDataFrame(rows, "ticker string, date_from string, date_to string, fetched_ts timestamp, payload string")
    plan = spark.createDataFrame([(t, "1", "2", "q") for t in "ABCD"], "ticker string, date_from string, date_to string, query string")
    assert {r.ticker: r.attempts for r in missing_replies(plan, payloads).collect()} == {"B": 3, "C": 3, "D": 0}


def test_transactions_equal_a_plain_ledger(spark):
    # Made-up closes with a gap, two rebalances and sales between, on and after them.
    rng = np.random.default_rng(6)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(12)]
    closes = {(t, d): None if (t, i) in (("B", 6), ("D", 11)) else float(rng.uniform(5, 20)) for t in "ABCD" for i, d in enumerate(days)}
    targets = {days[0]: {"A": 0.5, "B": 0.25, "C": 0.25}, days[6]: {"A": 0.3, "C": 0.3, "D": 0.4}}
    sales = [("B", days[3]), ("C", days[6]), ("A", days[9]), ("D", days[11])]
    fee, cash, units, worth, expected = 0.01, 1000.0, dict.fromkeys("ABCD", 0.0), {}, []
    for d in days:
        worth |= {t: closes[t, d] for t in "ABCD" if closes[t, d] is not None}
        equity = cash + sum(units[t] * worth.get(t, 0) for t in units)
        wanted = {t: targets[d].get(t, 0) * equity / worth[t] for t in units} if d in targets else \
            {t: 0.0 if (t, d) in sales else units[t] for t in units}
        for t in sorted(units):
            amount = (wanted[t] - units[t]) * worth[t]
            if wanted[t] != units[t]:
                expected.append((d, t, targets.get(d, {}).get(t, 0.0), wanted[t] - units[t], worth[t], amount, fee * abs(amount), equity))
                cash -= amount + fee * abs(amount)
                units[t] = wanted[t]
    weights = spark.createDataFrame([(d, t, w) for d, book in targets.items() for t, w in book.items()], "date date, ticker string, weight double")
    prices = spark.createDataFrame([(t, d, c) for (t, d), c in closes.items()], "ticker string, date date, close double")
    found = hrp.transactions(weights, spark.createDataFrame(sales, "ticker string, date date"), prices, 1000.0, fee)
    rows = [tuple(r) for r in found.orderBy("date", "ticker").collect()]
    assert [r[:2] for r in rows] == [r[:2] for r in expected]
    assert np.allclose([r[2:] for r in rows], [r[2:] for r in expected])


def test_cap_weights_example(spark):
    day = dt.date(2024, 1, 2)
    w = spark.createDataFrame([Row(date=day, ticker=t, weight=v) for t, v in (("A", 0.6), ("B", 0.3), ("C", 0.1))])
    got = {r.ticker: r.weight for r in hrp.cap_weights(w, 0.35).collect()}
    assert got == pytest.approx({"A": 0.35, "B": 0.4875, "C": 0.1625})


def test_spread_example(spark):
    prices = spark.createDataFrame([Row(ticker="AAAA", last=300.0)])
    r = quotes.spread_quotes(prices).first()
    assert (r.buy, r.sell, r.gross, r.fee, r.net) == (299.7, 300.3, 0.6, 0.24, 0.36)


def test_walk_forward_example(spark):
    # Made-up keys: 14 rows on distinct dates, so row order is date order.
    rows = [Row(ticker="T", date=dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(14)]
    folds = models.walk_forward_folds(spark.createDataFrame(rows)).collect()
    starts = sorted(min((r.date - dt.date(2020, 1, 1)).days for r in folds if r.fold == i and r.role == "test")
                    for i in range(5))
    assert starts == [4, 6, 8, 10, 12]


def test_argmax_ties_go_to_the_lower_class(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (1 / 3, 1 / 3, 1 / 3)], "s double, h double, b double")
    got = [r[0] for r in df.select(models.argmax_class(F.col("s"), F.col("h"), F.col("b"))).collect()]
    assert got == [-1, 0, -1]


def test_classification_report_matches_hand_counts(spark):
    # Made-up labels and predictions.
    rows = [(-1, -1), (-1, 0), (0, 0), (0, 0), (1, 1), (1, 0), (1, -1), (0, 1)]
    df = spark.createDataFrame(rows, "tbm_10d int, pred int")
    rep = {r.label: r for r in models.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(1 / 2) and rep["1"].recall == pytest.approx(1 / 3)
    assert rep["0"].precision == pytest.approx(2 / 4) and rep["0"].support == 3
    assert rep["accuracy"].precision == pytest.approx(4 / 8)
    f1 = [2 * p * r / (p + r) if p + r else 0.0 for p, r in ((1 / 2, 1 / 2), (2 / 4, 2 / 3), (1 / 2, 1 / 3))]
    assert rep["macro avg"].f1 == pytest.approx(sum(f1) / 3)


def test_fold_report_has_calls_and_areas_by_class(spark):
    # Made-up predictions of one fold without a true buy.
    rows = [(0, -1, -1, 0.8, 0.2, 0.0), (0, -1, 0, 0.3, 0.7, 0.0), (0, 0, 0, 0.4, 0.6, 0.0), (0, 0, 1, 0.1, 0.3, 0.6)]
    df = spark.createDataFrame(rows, "fold int, tbm_10d int, pred int, p_sell double, p_hold double, p_buy double")
    found = {r["class"]: r for r in models.fold_classification_report(df).collect()}
    assert set(found) == {"-1", "0", "1", "macro avg", "weighted avg"}
    assert tuple(found["-1"])[2:] == pytest.approx((1.0, 0.5, 2 / 3, 2, 1, 1, 0, 0.75))
    assert tuple(found["1"])[2:] == (0.0, 0.0, 0.0, 0, 0, 0, 0, None)
    assert tuple(found["weighted avg"])[3:] == pytest.approx((0.5, 0.5 * (2 / 3 + 0.5), 4, 1, 2, 1, None))


def test_threshold_metrics_brute_force(spark):
    rng = np.random.default_rng(1)
    p = rng.uniform(size=200)
    y = (rng.uniform(size=200) < p).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p double, y int")
    got = {r.cutoff: r for r in models.threshold_metrics(df, "p", "y").collect()}
    for c in (0.5, 0.6, 0.7, 0.8, 0.9):
        call = p >= c
        tp = int((call & (y == 1)).sum())
        assert got[c].calls == int(call.sum())
        assert got[c].precision == pytest.approx(tp / call.sum() if call.sum() else 0.0)
        assert got[c].recall == pytest.approx(tp / y.sum())


def test_vote_soft_and_hard(spark):
    # Made-up member outputs for two rows.
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    schema = "ticker string, date date, p_sell double, p_hold double, p_buy double, pred int"
    a = spark.createDataFrame([("T", d1, 0.5, 0.25, 0.25, -1), ("T", d2, 0.125, 0.625, 0.25, 0)], schema)
    b = spark.createDataFrame([("T", d1, 0.25, 0.25, 0.5, 1), ("T", d2, 0.5, 0.25, 0.25, -1)], schema)
    c = spark.createDataFrame([("T", d1, 0.25, 0.5, 0.25, 0), ("T", d2, 0.25, 0.5, 0.25, 0)], schema)
    got = {r.date: r for r in models.vote({"a": a, "b": b, "c": c}).collect()}
    assert got[d1].soft_proba_sell == pytest.approx(1 / 3) and got[d1].soft_pred == -1
    assert got[d1].hard_pred == -1
    assert got[d2].soft_proba_hold == pytest.approx(0.4583333333) and got[d2].soft_pred == 0
    assert got[d2].hard_pred == 0


def test_meta_label_marks_right_calls_and_thresholds(spark):
    rng = np.random.default_rng(5)
    rows, data = [], []
    for i in range(300):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=i)
        buy = float(rng.uniform())
        sell = float(rng.uniform(0, 1 - buy))
        pred = 1 if buy > sell else -1
        target = pred if rng.uniform() < buy else 0
        rows.append(("T", day, sell, 1 - buy - sell, buy, pred))
        data.append(("T", day, target, float(rng.uniform(1, 2)), float(rng.uniform(20, 80))))
    oof = spark.createDataFrame(rows, "ticker string, date date, pred_proba_sell double, pred_proba_hold double, "
                                      "pred_proba_buy double, primary_pred int")
    tab = spark.createDataFrame(data, "ticker string, date date, tbm_10d int, atr_14 double, rsi_14 double")
    out = models.meta_label(oof, tab).collect()
    assert len(out) == 300
    for r in out:
        assert r.y_meta == int(r.primary_pred == dict((d[1], d[2]) for d in data)[r.date])
        assert r.approved == int(r.meta_proba is not None and r.meta_proba > 0.30)
    assert sum(r.meta_proba is not None for r in out) == 5 * (300 // 6)


def test_deny_list_check_reports_entries_that_match_nothing(spark):
    from barwise.plans import panel
    from tests.compare import scale_dir
    got = {(r.list_name, r.name) for r in panel.deny_list_check(spark, scale_dir("sf0.01")).collect()}
    stored = {(r.list_name, r.name) for r in panel.deny_lists(spark, scale_dir("sf0.01")).collect()}
    assert got <= stored
    assert ("feature_exclude", "no_such_feature") in got
    assert ("feature_exclude", "SMA_20 ") in got
    assert ("feature_exclude", "sma_20") not in got
    assert ("stock_exclude", "asgv") in got


def test_long_fits_are_spread_over_tasks_on_little_data(spark):
    bars = spark.range(40).selectExpr("concat('t', id % 20) AS ticker", "date_add(date'2024-01-01', int(id)) AS date", "double(id) AS close")
    earlier = bars.repartition("ticker")
    expected = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert forecast.price_forecasts(earlier).rdd.getNumPartitions() == expected
    assert spectral.stl_features(earlier).rdd.getNumPartitions() == expected


@pytest.mark.parametrize("check", ["leakage_check", "redundancy_check", "multimodality_check"])
def test_checks_compute_the_panel_once(spark, monkeypatch, check):
    seen = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            seen.add(len(frame))
            yield frame

    columns = [*diagnostics_plans.HEADLINE_FEATURES, *diagnostics_plans.HEADLINE_LABELS]
    panel = spark.range(50).selectExpr(*[f"double(hash(id, '{c}', '{check}') % 97) AS `{c}`" for c in columns])
    monkeypatch.setattr(diagnostics_plans, "feature_panel", lambda spark, root: panel.mapInPandas(count, panel.schema))
    getattr(diagnostics_plans, check)(spark, "").collect()
    assert seen.value == 50


def test_forecasts_take_each_close_to_a_task_once(spark):
    df = spark.createDataFrame([], "ticker string, date date, close double")
    # Windows of closes for every bar would be as many times larger than the table as they are long.
    assert "collect_list" not in forecast.price_forecasts(df)._jdf.queryExecution().optimizedPlan().toString()


def test_accuracy_counts_forecasts_only(spark):
    rows = [("T", dt.date(2024, 1, 1) + dt.timedelta(i), 10.0 + i % 3) for i in range(30)]
    fits = forecast.price_forecasts(spark.createDataFrame(rows, "ticker string, date date, close double"), 20)
    assert {r.horizon: r.n for r in forecast.forecast_accuracy(fits).collect()} == {1: 10, 3: 8, 5: 6}
