"""Rolling hierarchical risk parity: window returns, covariance, shrinkage,
cluster weights, caps and a held-portfolio backtest.

Covariances are a blocked matrix product: the assets of a window are cut into
blocks of at most ``block`` assets and each pair of blocks meets in one task,
so no task holds more than two blocks of one window, whatever the universe.
The cluster step then needs one window's whole assets-by-assets matrix,
which is bounded by the universe of a single rebalance date.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.functions.joins import broadcast_if_small
from barwise.functions.shipping import ship_by_value
from barwise.session import materialize

PERIODS = 252


def _usable_closes() -> Column:
    """Number of closes that a return can start from, and the one on the end date; no return follows from a close of 0."""
    return F.count_if((F.col("close") != 0) | (F.col("close").isNotNull() & (F.col("date") == F.col("end_date"))))


def window_returns(windows: DataFrame, min_share: float = 0.5, days: int = 250) -> DataFrame:
    """``end_date, ticker, date, ret`` of the assets usable in each trailing window.

    A window with fewer than ``days * min_share`` distinct dates is skipped; an
    asset with a missing or NULL close on any of its window's dates is left out, and
    so is one whose close was 0 before the last date.  The first date of a window has no
    return.
    """
    dates = windows.groupBy("end_date").agg(F.count_distinct("date").alias("n_dates"))
    dates = dates.filter(F.col("n_dates") >= days * min_share)
    full = (windows.groupBy("end_date", "ticker").agg(_usable_closes().alias("n_close"))
            .join(dates, "end_date").filter(F.col("n_close") == F.col("n_dates")).select("end_date", "ticker"))
    rows = windows.join(full, ["end_date", "ticker"], "left_semi")
    prev = F.lag("close").over(Window.partitionBy("end_date", "ticker").orderBy("date"))
    return rows.select("end_date", "ticker", "date", (F.try_divide("close", prev) - 1).alias("ret"))


_COV_SCHEMA = T.StructType([T.StructField("end_date", T.DateType()), T.StructField("a", T.StringType()),
                            T.StructField("b", T.StringType()), T.StructField("cov", T.DoubleType())])


def _block_cov(pdf: pd.DataFrame) -> pd.DataFrame:
    """Covariance of every ordered pair across the two blocks held by this group."""
    end_date = pdf["end_date"].iloc[0]
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    wide = pdf.pivot_table(index="date", columns="ticker", values="ret", aggfunc="first").sort_index()
    wide = wide.dropna(how="all")
    blocks = pdf.drop_duplicates("ticker").set_index("ticker")["block"]
    left = [t for t in wide.columns if blocks[t] == bi]
    right = [t for t in wide.columns if blocks[t] == bj]
    x = wide.to_numpy(dtype=float)
    n = x.shape[0]
    if n < 2:
        return pd.DataFrame(columns=["end_date", "a", "b", "cov"])
    xc = x - x.mean(axis=0)
    cov = xc.T @ xc / (n - 1) * PERIODS
    idx = {t: k for k, t in enumerate(wide.columns)}
    pairs = [(a, b) for a in left for b in right]
    if bi != bj:
        pairs += [(b, a) for a, b in pairs]
    return pd.DataFrame({"end_date": [end_date] * len(pairs), "a": [p[0] for p in pairs],
                         "b": [p[1] for p in pairs], "cov": [float(cov[idx[a], idx[b]]) for a, b in pairs]})


def sample_covariance(returns: DataFrame, block: int = 200) -> DataFrame:
    """Annualised sample covariance of every ordered asset pair (``a = b`` included) per window."""
    ship_by_value(sys.modules[__name__])
    ranked = returns.select("end_date", "ticker").distinct().withColumn(
        "block", F.floor((F.dense_rank().over(Window.partitionBy("end_date").orderBy("ticker")) - 1) / block))
    nb = ranked.groupBy("end_date").agg((F.max("block") + 1).alias("nb"))
    keyed = returns.filter(F.col("ret").isNotNull()).join(ranked, ["end_date", "ticker"]).join(nb, "end_date")
    other = F.explode(F.sequence(F.lit(0), F.col("nb") - 1))
    spread = keyed.select("*", other.alias("o")).select(
        "end_date", "ticker", "date", "ret", "block",
        F.least("block", "o").alias("bi"), F.greatest("block", "o").alias("bj"))
    return spread.groupBy("end_date", "bi", "bj").applyInPandas(_block_cov, _COV_SCHEMA)


def ledoit_wolf(returns: DataFrame, cov: DataFrame) -> DataFrame:
    """Covariance shrunk toward a scaled identity with the Ledoit-Wolf intensity, annualised.

    With S the (biased, 1/n) sample covariance of the n returns, mu = trace(S)/p,
    d2 = ||S - mu I||^2 and b2 = min(d2, sum_t ||x_t x_t' - S||^2 / n^2), the
    estimate is (b2/d2) mu I + (1 - b2/d2) S.  Every term is a sum over
    pairs, computed from the pair table and a per-date pass over the returns.
    """
    r = returns.filter(F.col("ret").isNotNull())
    stats = r.groupBy("end_date").agg(F.count_distinct("date").alias("n"))
    means = r.groupBy("end_date", "ticker").agg(F.avg("ret").alias("m"))
    xc = r.join(means, ["end_date", "ticker"]).select("end_date", "ticker", "date", (F.col("ret") - F.col("m")).alias("x"))
    # Biased covariance from the annualised sample one.
    s = (cov.join(stats, "end_date")
         .withColumn("s", F.col("cov") / PERIODS * (F.col("n") - 1) / F.col("n")))
    p = s.filter(F.col("a") == F.col("b")).groupBy("end_date").agg(
        F.count(F.lit(1)).alias("p"), F.avg("s").alias("mu"))
    d2 = (s.join(p, "end_date")
          .groupBy("end_date").agg(F.sum(F.pow(F.col("s") - F.when(F.col("a") == F.col("b"), F.col("mu"))
                                               .otherwise(0.0), 2)).alias("d2")))
    # sum_t ||x_t x_t'||^2 = sum_t (sum_i x_ti^2)^2
    sq = xc.groupBy("end_date", "date").agg(F.sum(F.col("x") * F.col("x")).alias("q"))
    t4 = sq.groupBy("end_date").agg(F.sum(F.col("q") * F.col("q")).alias("t4"))
    s2 = s.groupBy("end_date").agg(F.sum(F.col("s") * F.col("s")).alias("s2"))
    shrink = (stats.join(d2, "end_date").join(t4, "end_date").join(s2, "end_date").join(p, "end_date")
              .withColumn("b2", F.least(F.col("d2"), (F.col("t4") / F.col("n") - F.col("s2")) / F.col("n")))
              .withColumn("delta", F.when(F.col("d2") > 0, F.col("b2") / F.col("d2")).otherwise(F.lit(1.0)))
              .select("end_date", "n", "mu", "delta"))
    out = s.drop("n").join(F.broadcast(shrink), "end_date")
    shrunk = (1 - F.col("delta")) * F.col("s") + F.when(F.col("a") == F.col("b"), F.col("delta") * F.col("mu")) \
        .otherwise(0.0)
    return out.select("end_date", "a", "b", (shrunk * PERIODS).alias("cov"))


_W_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()),
                          T.StructField("weight", T.DoubleType())])


def closest_links(dist: np.ndarray) -> list[tuple[float, int, int]]:
    """Minimum spanning tree of a distance matrix, shortest link first; ties go to the first pair.

    The tree grows by the shortest link to an asset outside it, so time and memory are
    quadratic in the assets.
    """
    n = len(dist)
    outside = np.arange(1, n)
    reach, source = dist[0, 1:].astype(float), np.zeros(max(n - 1, 0), dtype=int)
    links = []
    while len(outside):
        at = np.lexsort((np.maximum(source, outside), np.minimum(source, outside), reach))[0] \
            if (reach == reach.min()).sum() > 1 else int(np.argmin(reach))
        new = outside[at]
        links.append((float(reach[at]), int(min(source[at], new)), int(max(source[at], new))))
        outside, reach, source = (np.delete(x, at) for x in (outside, reach, source))
        d = dist[new, outside]
        pair, old = (np.minimum(new, outside) * n + np.maximum(new, outside), np.minimum(source, outside) * n + np.maximum(source, outside))
        nearer = (d < reach) | ((d == reach) & (pair < old))
        reach, source = np.where(nearer, d, reach), np.where(nearer, new, source)
    return sorted(links)


def single_linkage(dist: np.ndarray) -> list[tuple[float, list[int], list[int]]]:
    """Merges of a single-linkage tree: distance and both clusters, the one with the first asset on the left."""
    home = list(range(len(dist)))
    members = {i: [i] for i in home}
    merges = []
    for d, a, b in closest_links(dist):
        first, second = sorted((home[a], home[b]))
        left, right = members[first], members.pop(second)
        merges.append((d, left, right))
        members[first] = left + right
        for i in right:
            home[i] = first
    return merges


def correlation_distance(cov: np.ndarray) -> np.ndarray:
    sd = np.sqrt(np.clip(np.diag(cov), 1e-300, None))
    return np.sqrt((1.0 - np.clip(cov / np.outer(sd, sd), -1.0, 1.0)) / 2.0)


def _hrp(cov: np.ndarray) -> np.ndarray:
    """Recursive bisection weights of a covariance matrix."""
    merges = single_linkage(correlation_distance(cov))
    order = merges[-1][1] + merges[-1][2] if merges else list(range(len(cov)))
    w = np.ones(len(order))
    clusters = [order]
    while clusters:
        nxt = []
        for c in clusters:
            if len(c) < 2:
                continue
            half = len(c) // 2
            left, right = c[:half], c[half:]
            var = []
            for part in (left, right):
                sub = cov[np.ix_(part, part)]
                ivp = 1.0 / np.diag(sub)
                ivp /= ivp.sum()
                var.append(float(ivp @ sub @ ivp))
            alpha = 1.0 - var[0] / (var[0] + var[1])
            w[left] *= alpha
            w[right] *= 1.0 - alpha
            nxt += [left, right]
        clusters = nxt
    return w / w.sum()


def _matrix(pdf: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    """Assets in order and their covariance matrix."""
    m = pdf.pivot_table(index="a", columns="b", values="cov", aggfunc="first").sort_index().sort_index(axis=1)
    return list(m.index), m.to_numpy(dtype=float)


def _hrp_group(pdf: pd.DataFrame) -> pd.DataFrame:
    end_date = pdf["end_date"].iloc[0]
    names, m = _matrix(pdf)
    w = _hrp(m) if len(names) > 1 else np.ones(len(names))
    return pd.DataFrame({"date": [end_date] * len(names), "ticker": names, "weight": w})


def hrp_weights(cov: DataFrame) -> DataFrame:
    """``date, ticker, weight`` of hierarchical risk parity per rebalance date."""
    ship_by_value(sys.modules[__name__])
    return cov.groupBy("end_date").applyInPandas(_hrp_group, _W_SCHEMA)


def _cluster_group(pdf: pd.DataFrame) -> pd.DataFrame:
    names, m = _matrix(pdf)
    merges = single_linkage(correlation_distance(m))
    return pd.DataFrame({
        "end_date": [pdf["end_date"].iloc[0]] * len(merges), "step": range(1, len(merges) + 1), "distance": [d for d, _, _ in merges],
        "left_assets": [[names[i] for i in sorted(left)] for _, left, _ in merges],
        "right_assets": [[names[i] for i in sorted(right)] for _, _, right in merges]})


def asset_clusters(cov: DataFrame) -> DataFrame:
    """Merges of the cluster tree of each rebalance date, closest clusters first.

    Two assets are ``sqrt((1 - correlation) / 2)`` apart, two clusters as far as their
    closest members.  A date with one asset has no merges.
    """
    ship_by_value(sys.modules[__name__])
    return cov.groupBy("end_date").applyInPandas(
        _cluster_group, "end_date date, step int, distance double, left_assets array<string>, right_assets array<string>")


def inverse_variance_weights(returns: DataFrame) -> DataFrame:
    """``date, ticker, weight`` proportional to 1 / sample variance of the window's returns."""
    v = returns.groupBy("end_date", "ticker").agg(F.var_samp("ret").alias("v")).filter(F.col("v") > 0)
    inv = F.lit(1.0) / F.col("v")
    return v.select(F.col("end_date").alias("date"), "ticker",
                    (inv / F.sum(inv).over(Window.partitionBy("end_date"))).alias("weight"))


def cap_weights(weights: DataFrame, cap: float = 0.10) -> DataFrame:
    """Clip weights at ``cap``, spread the excess once over the weights below it
    in proportion to their size, then renormalise per date."""
    by_date = Window.partitionBy("date")
    w = F.col("weight")
    excess = F.sum(F.when(w > cap, w - cap).otherwise(0.0)).over(by_date)
    below = F.sum(F.when(w < cap, w).otherwise(0.0)).over(by_date)
    spread = (F.when(w > cap, F.lit(cap))
              .when((w < cap) & (below > 0), w + excess * w / below).otherwise(w))
    capped = weights.withColumn("_w", spread)
    return capped.select("date", "ticker", (F.col("_w") / F.sum("_w").over(by_date)).alias("weight"))


def held_backtest(weights: DataFrame, prices: DataFrame, fee: float = 0.0003,
                  exits: DataFrame | None = None) -> DataFrame:
    """Daily ``ret``, ``turnover`` and ``growth`` of a portfolio set to ``weights`` on
    each rebalance date and left to drift with prices until the next one.

    ``prices``: ``ticker, date, close``.  A holding period runs from its
    rebalance date to the next one inclusive, so the next rebalance day's move
    still belongs to the old book.  Turnover on a rebalance date is the sum of
    absolute differences between the new targets and the drifted weights
    (the whole book on the first date); fees are ``fee`` times turnover.
    ``exits`` (``ticker, exit_date``) forces a holding to cash from its first
    exit date in a period until the next rebalance; the sale counts as turnover
    of that day and pays its fee.  A holding is worth what its closes say, also after a
    close of 0; one bought at such a close keeps its value.
    """
    order = Window.orderBy("start")
    starts = (weights.select(F.col("date").alias("start")).distinct()
              .withColumn("next_start", F.lead("start").over(order)))
    cal = prices.select("date").distinct()
    periods = cal.join(F.broadcast(starts), (F.col("date") >= F.col("start"))
                       & (F.col("next_start").isNull() | (F.col("date") <= F.col("next_start"))))
    held = weights.withColumnRenamed("date", "start").join(periods, "start").join(prices.select("ticker", "date", "close"), ["ticker", "date"], "left")
    if exits is not None:
        first_exit = (weights.select(F.col("date").alias("start"), "ticker").join(F.broadcast(starts), "start")
                      .join(broadcast_if_small(exits), "ticker")
                      .filter((F.col("exit_date") >= F.col("start"))
                              & (F.col("next_start").isNull() | (F.col("exit_date") < F.col("next_start"))))
                      .groupBy("start", "ticker").agg(F.min("exit_date").alias("exit_date")))
        held = (held.join(first_exit, ["start", "ticker"], "left")
                .withColumn("close", F.when(F.col("exit_date").isNull() | (F.col("date") <= F.col("exit_date")), F.col("close"))))
    else:
        held = held.withColumn("exit_date", F.lit(None).cast("date"))
    past = Window.partitionBy("start", "ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.try_divide(F.last("close", ignorenulls=True).over(past), F.first("close", ignorenulls=True).over(past))
    held = held.withColumn("value", F.col("weight") * F.coalesce(growth, F.lit(1.0))).persist()
    book = held.groupBy("start", "date").agg(F.sum("value").alias("value"))
    moves = (book.withColumn("prev", F.lag("value").over(Window.partitionBy("start").orderBy("date")))
             .filter(F.col("date") > F.col("start"))
             .select("date", (F.try_divide("value", "prev") - 1).alias("move")))
    drift = (held.filter(F.col("date") == F.col("next_start"))
             .withColumn("drift", F.try_divide("value", F.sum("value").over(Window.partitionBy("start"))))
             .filter(F.col("exit_date").isNull())
             .select(F.col("next_start").alias("start"), "ticker", "drift"))
    targets = weights.select(F.col("date").alias("start"), "ticker", "weight")
    rebalanced = (targets.join(drift, ["start", "ticker"], "full")
                  .select(F.col("start").alias("date"),
                          F.abs(F.coalesce("weight", F.lit(0.0)) - F.coalesce("drift", F.lit(0.0))).alias("traded")))
    # A holding is sold on the last bar date up to its exit date.
    sold = (held.filter(F.col("date") <= F.col("exit_date")).groupBy("start", "ticker")
            .agg(F.max("date").alias("date"), F.max_by("value", "date").alias("sold"))
            .join(book, ["start", "date"]).select("date", F.try_divide("sold", "value").alias("traded")))
    turnover = rebalanced.unionByName(sold).groupBy("date").agg(F.sum("traded").alias("turnover"))
    days = (cal.join(starts.select("start"), cal["date"] >= F.col("start"), "left_semi")
            .join(moves, "date", "left").join(turnover, "date", "left")
            .select("date", F.coalesce("turnover", F.lit(0.0)).alias("turnover"),
                    (F.coalesce("move", F.lit(0.0)) - fee * F.coalesce("turnover", F.lit(0.0))).alias("ret")))
    growth_all = F.product(1 + F.col("ret")).over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("date", "ret", "turnover", growth_all.alias("growth"))


def held_assets(windows: DataFrame, min_share: float = 0.5, days: int = 250) -> DataFrame:
    """``end_date, ticker`` of the book bought at each rebalance date.

    It holds the assets whose returns are known on every date of the trailing window; where the window
    has fewer than ``days * min_share`` dates, those with a close on the rebalance date.
    """
    dates = windows.groupBy("end_date").agg(F.count_distinct("date").alias("n_dates"))
    closes = windows.groupBy("end_date", "ticker").agg(
        _usable_closes().alias("n_close"), F.count(F.when(F.col("date") == F.col("end_date"), F.col("close"))).alias("at_end"))
    full = F.when(F.col("n_dates") >= days * min_share, F.col("n_close") == F.col("n_dates")).otherwise(F.col("at_end") > 0)
    return closes.join(dates, "end_date").where(full).select("end_date", "ticker")


def forced_sales(held: DataFrame, exits: DataFrame, ends: DataFrame) -> DataFrame:
    """The first of the ``exits`` (``ticker, date, reason``) of every held asset between two rebalance dates.

    An exit on a rebalance date concerns the book held until then.  A sold asset stays in
    cash until the next rebalance.  On one date the first reason by name counts.
    """
    # One row per calendar day: the rebalance date of the book held on it.
    following = F.coalesce(F.lead("end_date").over(Window.orderBy("end_date")), exits.agg(F.max("date")).scalar(), F.col("end_date"))
    spans = ends.select("end_date", following.alias("until")).where("until > end_date")
    books = spans.select("end_date", F.explode(F.sequence(F.date_add("end_date", 1), F.col("until"))).alias("date"))
    sold = exits.join(books, "date").join(held, ["end_date", "ticker"], "left_semi")
    return (sold.groupBy("end_date", "ticker").agg(F.min(F.struct("date", "reason")).alias("exit"))
            .select("ticker", "exit.date", "exit.reason"))


def transactions(weights: DataFrame, sales: DataFrame, closes: DataFrame, cash: float = 1_000_000.0, fee: float = 0.0003) -> DataFrame:
    """Every change of a holding of a book that starts with ``cash``, net by day and ticker.

    ``weights`` (``date, ticker, weight``) are the targets of each rebalance date, bought at the
    closes of that day; ``sales`` (``ticker, date``) turn a holding into cash until the next
    rebalance.  A ticker without a close is worth its latest one.  Commissions are ``fee``
    times the traded amount and are paid from cash.

    Equity at a rebalance depends on the commission of the one before, so one small
    aggregation runs for each rebalance date; only its totals reach the driver.
    """
    spark = weights.sparkSession
    starts = weights.select(F.col("date").alias("start")).distinct()
    following = F.lead("start").over(Window.orderBy("start"))
    spans = starts.select("start", F.coalesce(following, closes.agg(F.max("date")).scalar()).alias("until"), following.isNull().alias("final"))
    days = (closes.select("date").distinct().join(spans.select("start", "until", "final", F.explode(F.sequence("start", "until")).alias("date")), "date"))
    held = weights.select(F.col("date").alias("start"), "ticker", "weight").where("weight <> 0")
    # Sales on a rebalance date are part of that day's rebalancing.
    sold = (sales.join(days.where("date > start and (date < until or final)"), "date").groupBy("start", "ticker").agg(F.min("date").alias("sold")))
    past = Window.partitionBy("start", "ticker").orderBy("date")
    price = F.last("close", ignorenulls=True).over(past)
    # For each unit of equity at the start: ``units`` bought, ``worth`` of what is left of them on a day.
    book = (held.join(days, "start").join(closes.select("ticker", "date", "close"), ["ticker", "date"], "left").join(sold, ["start", "ticker"], "left")
            .withColumn("close", F.when(F.col("sold").isNull() | (F.col("date") <= F.col("sold")), F.col("close")))
            .withColumn("price", price).withColumn("units", F.try_divide("weight", F.first("price").over(past))))
    book = materialize(book.withColumn("left", F.when(F.col("date") > F.col("sold"), 0.0).otherwise(F.col("units")))
                       .withColumn("worth", F.col("units") * F.col("price") * F.when(F.col("date") > F.col("sold"), 1 - fee).otherwise(1.0)))
    before = book.where("date = until and not final").select(F.col("until").alias("start"), "ticker", F.col("left").alias("had"), F.col("price").alias("old_price"))
    now = book.where("date = start").select("start", "ticker", "weight", "price", F.col("units").alias("has"))
    changes = materialize(now.join(before, ["start", "ticker"], "full").select(
        "start", "ticker", F.coalesce("weight", F.lit(0.0)).alias("weight"), F.coalesce("price", "old_price").alias("price"),
        F.coalesce("has", F.lit(0.0)).alias("has"), F.coalesce("had", F.lit(0.0)).alias("had")))
    worth = {(r.start, r.date): r.worth for r in book.groupBy("start", "date").agg(F.sum("worth").alias("worth"))
             .join(spans.select("start", "until"), "start").where("date in (start, until)").select("start", "date", "worth").collect()}
    state, equity, last = [], cash, 0.0
    for start, until in sorted((r.start, r.until) for r in spans.collect()):
        traded = changes.where(F.col("start") == F.lit(start)).agg(F.sum(F.abs(F.col("has") * equity - F.col("had") * last) * F.col("price"))).first()[0] or 0.0
        # Cash after trading, commission included.
        rest = equity * (1 - worth.get((start, start), 0.0)) - fee * traded
        state.append((start, equity, last, rest))
        equity, last = rest + equity * worth.get((start, until), 0.0), equity
    scale = F.broadcast(spark.createDataFrame(state, "start date, equity double, last double, rest double"))
    rebalanced = changes.join(scale, "start").select(
        F.col("start").alias("date"), "ticker", "weight", (F.col("has") * F.col("equity") - F.col("had") * F.col("last")).alias("quantity"), "price", "equity")
    value = book.groupBy("start", "date").agg(F.sum("worth").alias("worth"))
    left = book.where("date = sold").select("start", "date", "ticker", "units", "price").join(value, ["start", "date"])
    sales_rows = left.join(scale, "start").select("date", "ticker", F.lit(0.0).alias("weight"), (-F.col("units") * F.col("equity")).alias("quantity"), "price",
                                                  (F.col("rest") + F.col("equity") * F.col("worth")).alias("equity"))
    amount = F.col("quantity") * F.col("price")
    return rebalanced.unionByName(sales_rows).where("quantity <> 0").select(
        "date", "ticker", "weight", "quantity", "price", amount.alias("amount"), (fee * F.abs(amount)).alias("commission"), "equity")


def trading_costs(trades: DataFrame) -> DataFrame:
    """Number of transactions, total turnover and total commission."""
    return trades.agg(F.count(F.lit(1)).alias("transactions"), F.sum(F.abs("amount")).alias("turnover"), F.sum("commission").alias("commission"))
