"""Event marking and triple-barrier labelling.

Labels look ahead by design: for each bar the path is the closes of the next
``h`` rows of the same ticker.  One array of the next ``max(h)`` closes is
collected per bar, the first profit and stop touches are located once, and
every horizon is answered by comparing those two positions with ``h``.  The
work per bar is bounded by the longest horizon, not by the history length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.windows import series

HORIZONS = (2, 3, 5, 7, 10, 15, 20, 25, 30, 40, 60)


def first_touches(df: DataFrame, vol: str = "atr_14", pt: float = 2.0, sl: float = 2.0,
                  max_horizon: int = 60) -> DataFrame:
    """Add the 1-based row offsets ``_up_at`` / ``_dn_at`` of the first future close at
    or beyond the profit / stop barrier within ``max_horizon`` rows (0 when none)."""
    ahead = series().rowsBetween(1, max_horizon)
    # A struct keeps NULL closes in place so that offsets stay row offsets.
    path = F.collect_list(F.struct(F.col("close").alias("c"))).over(ahead)
    upper = F.col("close") + pt * F.col(vol)
    lower = F.col("close") - sl * F.col(vol)
    up_at = F.array_position(F.transform(path, lambda p: p["c"] >= upper), True)
    dn_at = F.array_position(F.transform(path, lambda p: p["c"] <= lower), True)
    return df.select("*", up_at.cast("int").alias("_up_at"), dn_at.cast("int").alias("_dn_at"))


def barrier_label(horizon: Column) -> Column:
    """+1 if the profit barrier is touched first within ``horizon`` rows, -1 if the
    stop is, +1 when both on the same row, 0 otherwise (including NULL volatility)."""
    up = (F.col("_up_at") > 0) & (F.col("_up_at") <= horizon)
    dn = (F.col("_dn_at") > 0) & (F.col("_dn_at") <= horizon)
    label = (F.when(up & (~dn | (F.col("_up_at") <= F.col("_dn_at"))), 1)
             .when(dn, -1).otherwise(0))
    return F.coalesce(label, F.lit(0))


def triple_barrier(df: DataFrame, horizons=HORIZONS, vol: str = "atr_14", event: str | None = "cusum_event",
                   pt: float = 2.0, sl: float = 2.0, week_end: bool = True) -> DataFrame:
    """``tbm_{h}d`` labels for every horizon (and ``tbm_friday``: horizon
    ``max(0, 4 - weekday)`` rows).  With ``event`` set, only rows whose event
    is non-zero are labelled; all others get 0."""
    touched = first_touches(df, vol, pt, sl, max(horizons))
    is_event = (F.col(event) != 0) if event else F.lit(True)
    labels = [F.when(is_event, barrier_label(F.lit(h))).otherwise(0).alias(f"tbm_{h}d") for h in horizons]
    if week_end:
        fri = F.greatest(F.lit(0), 4 - F.weekday("date"))
        labels.append(F.when(is_event, barrier_label(fri)).otherwise(0).alias("tbm_friday"))
    return touched.select("*", *labels).drop("_up_at", "_dn_at")


def decision_dates(df: DataFrame, horizon: int, vol: str = "atr_14", event: str = "cusum_event") -> DataFrame:
    """``ticker, date`` and ``decided``, the date whose close settles the row's label.

    That is the first touch of a barrier or else the last of the next ``horizon`` rows.  A
    row that gets no label, or has no later row, is decided on its own date.
    """
    touched = first_touches(df, vol, max_horizon=horizon)
    dates = F.collect_list("date").over(series().rowsBetween(1, horizon))
    # The first touch; a barrier that is never touched has place 0.
    touch = F.least(*[F.when(F.col(c) > 0, F.col(c)) for c in ("_up_at", "_dn_at")])
    looks = (F.col(event) != 0) & F.col(vol).isNotNull()
    return touched.select("ticker", "date", "_up_at", "_dn_at", looks.alias("looks"), dates.alias("dates")).select(
        "ticker", "date", F.when(F.col("looks") & (F.size("dates") > 0), F.element_at("dates", F.coalesce(touch, F.lit(-1))))
        .otherwise(F.col("date")).alias("decided"))


def label_columns(df: DataFrame, prefix: str = "tbm_") -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def label_distribution(df: DataFrame, prefix: str = "tbm_") -> DataFrame:
    """Count and percent (half-even, 2 dp) of each class in every label column."""
    cols = label_columns(df, prefix)
    long = df.select(*[F.col(c).cast("int") for c in cols]).unpivot([], cols, "label", "class") \
        .filter(F.col("class").isNotNull())
    counts = long.groupBy("label", "class").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("label"))
    return counts.select("label", "class", "n", F.bround(100.0 * F.col("n") / total, 2).alias("pct"))


def hit_rate_by_key(labelled: DataFrame, label: str = "tbm_10d", key: str = "ticker",
                    event: str = "cusum_event") -> DataFrame:
    """Among event rows, the count and share of each label value per key."""
    events = labelled.filter(F.col(event) != 0)
    counts = events.groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(key, label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy(key))).alias("share"))


def event_rate(df: DataFrame, event: str = "cusum_event") -> DataFrame:
    """Rows per event value, with the share of non-zero rows over the whole table."""
    counts = df.groupBy(event).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    nonzero = F.sum(F.when(F.col(event) != 0, F.col("n")).otherwise(0)).over(Window.partitionBy())
    return counts.select(event, "n", (nonzero / total).alias("event_share"))
