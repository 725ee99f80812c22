"""Cleaning the bar panel: gap filling, split adjustment, anomaly scans, calendars.

Per-ticker work is expressed with windows partitioned by ticker, so a panel is
shuffled once by ticker and every ticker's history is processed in one task in
date order.  A daily series is bounded by the calendar (about 252 rows a year),
so even the longest-lived ticker is a small partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.joins import broadcast_if_small
from barwise.functions.windows import cumulative, series

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]


def fill_internal(bars: DataFrame, cols: list[str] = PRICE_COLUMNS, key: str = "ticker",
                  order: str = "date") -> DataFrame:
    """Forward-fill each column only between its first and last non-null value.

    Leading NULLs stay NULL because nothing precedes them; trailing NULLs stay
    NULL because they lie after the column's last valid date.
    """
    whole = Window.partitionBy(key)
    cum = cumulative(key, order)
    out = []
    for c in cols:
        last_valid = F.max(F.when(F.col(c).isNotNull(), F.col(order))).over(whole)
        out.append(F.when(F.col(order) <= last_valid, F.last(F.col(c), ignorenulls=True).over(cum)).alias(c))
    others = [c for c in bars.columns if c not in cols]
    return bars.select(*others, *out).select(*bars.columns)


def split_factors(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """``f`` per bar: product of the ticker's split ratios dated strictly after the bar.

    Only splits dated on one of the ticker's bars count (the left join keeps
    exactly those).  The product runs over a reversed cumulative frame, which
    Spark evaluates in one pass, instead of an unbounded-following frame.
    """
    per_day = splits.groupBy("ticker", "date").agg(F.product("ratio").alias("day_ratio"))
    joined = bars.join(per_day, ["ticker", "date"], "left")
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn("split_factor", F.coalesce(F.product(F.col("day_ratio")).over(later), F.lit(1.0))) \
        .drop("day_ratio")


def adjust_splits(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Express every bar in today's share units: prices / f, volume * f."""
    f = F.col("split_factor")
    adjusted = split_factors(bars, splits)
    return adjusted.select(
        "ticker", "date",
        *[(F.col(c) / f).alias(c) for c in ["open", "high", "low", "close"]],
        (F.col("volume") * f).alias("volume"),
    )


def normalize_prices(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Gap-filled, split-adjusted bars: the continuous panel every feature reads."""
    return adjust_splits(fill_internal(bars.select(*BAR_COLUMNS)), splits)


def large_returns(bars: DataFrame, threshold: float = 0.99) -> DataFrame:
    """Bars whose close moved more than ``threshold`` from the ticker's preceding bar."""
    prev = F.lag("close").over(series())
    scan = bars.select("ticker", "date", prev.alias("prev_close"), "close")
    ret = F.col("close") / F.col("prev_close") - 1
    return scan.filter(F.col("close").isNotNull() & F.col("prev_close").isNotNull() & (F.col("prev_close") != 0)) \
        .withColumn("ret", ret).filter(F.abs(F.col("ret")) > threshold)


def sigma_outliers(bars: DataFrame, k: float = 20.0) -> DataFrame:
    """Daily returns more than ``k`` sample deviations from the ticker's own mean return."""
    ret = F.try_divide(F.col("close"), F.lag("close").over(series())) - 1
    with_ret = bars.select("ticker", "date", ret.alias("ret"))
    whole = Window.partitionBy("ticker")
    stats = with_ret.select(
        "ticker", "date", "ret",
        F.avg("ret").over(whole).alias("m"),
        F.stddev_samp("ret").over(whole).alias("s"),
        F.count("ret").over(whole).alias("n"),
    )
    z = (F.col("ret") - F.col("m")) / F.col("s")
    return stats.filter((F.col("n") >= 2) & (F.col("s") > 0) & (F.abs(F.col("ret") - F.col("m")) > k * F.col("s"))) \
        .select("ticker", "date", "ret", z.alias("z"))


def panel_dates(bars: DataFrame) -> DataFrame:
    """Distinct dates on which any ticker has a bar (one row per trading day)."""
    return bars.select("date").distinct()


def split_candidates(bars: DataFrame, outliers: DataFrame) -> DataFrame:
    """Each ticker's latest outlier, with the panel date before it, as a suggested split.

    The previous-trading-day lookup runs over the distinct calendar, which has
    one row per trading day regardless of how many tickers or bars there are, so
    its single ordered window stays small.
    """
    calendar = panel_dates(bars).select(
        F.col("date").alias("event_date"),
        F.lag("date").over(Window.orderBy("date")).alias("pre_event_date"),
    )
    latest = outliers.groupBy("ticker").agg(
        F.max("date").alias("event_date"),
        F.max_by("ret", "date").alias("ret"),
    )
    return latest.join(broadcast_if_small(calendar), "event_date", "left").select(
        "ticker", "pre_event_date", "event_date",
        F.format_string("%.2f%%", F.col("ret") * 100).alias("change_pct"),
    )


def exclude_tickers(bars: DataFrame, names: DataFrame) -> DataFrame:
    """Bars whose ticker matches no listed name exactly."""
    deny = names.select(F.col("name").alias("ticker")).distinct()
    return bars.join(broadcast_if_small(deny), "ticker", "left_anti")


def align_calendar(bars: DataFrame, value: str = "close") -> DataFrame:
    """Square (date, ticker) grid over the union of trading dates, value NULL where absent.

    The trading calendar is one sorted array (one element per trading day)
    computed as a scalar subquery; each ticker row explodes it, so the grid is
    generated where the ticker lives without a join of the two sets.
    """
    calendar = bars.agg(F.array_sort(F.collect_set("date"))).scalar()
    grid = bars.select("ticker").distinct().select("ticker", F.explode(calendar).alias("date"))
    values = bars.select("ticker", "date", value)
    return grid.join(values, ["ticker", "date"], "left").select("date", "ticker", value)


def last_trading_dates(bars: DataFrame) -> DataFrame:
    """Each ticker's last date with a close, and whether that is the panel's last date."""
    panel_end = bars.agg(F.max("date")).scalar()
    last = bars.groupBy("ticker").agg(F.max(F.when(F.col("close").isNotNull(), F.col("date"))).alias("last_date"))
    return last.filter(F.col("last_date").isNotNull()) \
        .withColumn("is_panel_end", F.col("last_date") == panel_end)


def panel_extent(bars: DataFrame) -> DataFrame:
    """Ticker count, bar count and date span of a panel."""
    return bars.agg(
        F.count_distinct("ticker").alias("n_tickers"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def quarter_starts(bars: DataFrame, first_year: int = 2015, months: int = 3) -> DataFrame:
    """Rebalance dates: every ``months`` months from January of ``first_year``, rolled
    forward to the next date on which any ticker has a bar.

    Candidate month starts come from a ``sequence`` over the panel span; each one is
    rolled forward to the next trading day, however far away it is.
    """
    dates = panel_dates(bars)
    span = dates.agg(F.max("date").alias("hi"))
    starts = span.select(F.explode(F.sequence(
        F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.col("hi"),
        F.expr(f"INTERVAL {months} MONTH"))).alias("anchor"))
    # Every calendar day leads to the next trading day; both lists are as long as the calendar.
    before = F.lag("date").over(Window.orderBy("date"))
    first = F.least("date", F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
    days = dates.select(F.col("date").alias("end_date"), F.coalesce(F.date_add(before, 1), first).alias("from"))
    days = days.select("end_date", F.explode(F.sequence("from", "end_date")).alias("anchor"))
    return starts.join(days, "anchor").select("end_date").distinct()


def trailing_window(bars: DataFrame, end_dates: DataFrame, days: int = 250,
                    value: str = "close") -> DataFrame:
    """Bars in ``[end - (days - 1), end]`` (calendar days) for every end date.

    A range join written as an equi-join: dates are bucketed into blocks of
    ``days`` days, each end date is listed under the (at most two) blocks its
    window touches, and the exact range is checked after the equi-join.  No bar
    is copied more often than the number of windows that contain it.
    """
    block = F.floor(F.unix_date("date") / days)
    ends = end_dates.select("end_date").distinct().select(
        "end_date",
        F.explode(F.sequence(
            F.floor((F.unix_date("end_date") - (days - 1)) / days),
            F.floor(F.unix_date("end_date") / days))).alias("block"),
    )
    keyed = bars.select("ticker", "date", value, block.alias("block"))
    return keyed.join(broadcast_if_small(ends), "block") \
        .filter((F.col("date") <= F.col("end_date")) & (F.col("date") >= F.date_sub("end_date", days - 1))) \
        .select("end_date", "ticker", "date", value)


def asof_rate(bars: DataFrame, rates: DataFrame, fill: float = -1.0) -> DataFrame:
    """Attach the latest rate dated at or before each bar (``fill`` before the first).

    The rate sheet has at most one row per calendar day.  Each rate is expanded
    to the calendar days it is in force, ``[date, next date)``, which turns the
    as-of lookup into an equi-join on the bar date; the expanded table has one
    row per calendar day of the sheet's span, independent of the bar count.
    """
    valid = rates.filter(F.col("cbr_rate").isNotNull()).select("date", "cbr_rate")
    last_bar = bars.agg(F.max("date")).scalar()
    # The sheet has one row per calendar day, so this single ordered window is small.
    nxt = F.lead("date").over(Window.orderBy("date"))
    spans = valid.select("date", "cbr_rate", nxt.alias("until")).select(
        F.explode(F.sequence(
            F.col("date"),
            F.coalesce(F.date_sub("until", 1), F.greatest(F.col("date"), last_bar)))).alias("date"),
        "cbr_rate",
    )
    return bars.join(spans, "date", "left") \
        .withColumn("cbr_rate", F.coalesce(F.col("cbr_rate"), F.lit(fill))) \
        .select(*bars.columns, "cbr_rate")
