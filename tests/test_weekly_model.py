"""The weekly model learns from closed labels only."""

from datetime import date, timedelta

from barwise.plans import models, panel


def test_weekly_signals_follow_earlier_labels(spark, monkeypatch):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(60)]
    rows = [(d, t, label, float(label) + i % 3 / 10, 1.0) for i, d in enumerate(days)
            for t, label in (("A", 1), ("B", -1 if i % 2 else 0))]
    data = spark.createDataFrame(rows, "date date, ticker string, tbm_10d int, hint double, flat double")
    monkeypatch.setattr(models, "training_rows", lambda *_: data)
    monkeypatch.setattr(panel, "bars", lambda *_: data)
    monkeypatch.setattr(models, "SKIPPED_WEEKS", 1)
    found = models.model_signals(spark, "").collect()
    expected = {(d, t): label for d, t, label, *_ in rows}
    weeks = {d for d in days if (d.weekday() == 0 or d == days[-1]) and d - timedelta(days=10) > days[0]}
    assert {r.signal_date for r in found} == weeks and len(found) == 2 * len(weeks)
    assert all(r.signal == expected[r.signal_date, r.ticker] for r in found)
