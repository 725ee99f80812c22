"""A full backtest report per strategy from its daily returns and weights.

Statistics are grouped aggregates over the strategy's daily series, holding
spells (trades) found by gaps-and-islands over each (strategy, ticker) weight
series, and lookback returns read from the equity curve at anchor dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators import portfolio as pf


def holding_spells(weights: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per unbroken spell of positive weight: start, end, length in bars,
    compounded ticker return and whether the spell is still open at the panel end.

    A weight earns the return of the next bar, so a spell's return runs from the
    bar after its start to the bar after its end."""
    w = Window.partitionBy("strategy", "ticker").orderBy("date")
    held = F.col("weight") > 0
    earned = returns.select("ticker", "date", F.lead("ret").over(Window.partitionBy("ticker").orderBy("date")).alias("ret"))
    marked = weights.join(earned, ["ticker", "date"], "left").select(
        "strategy", "ticker", "date", held.alias("held"), F.coalesce("ret", F.lit(0.0)).alias("ret"),
        (F.row_number().over(w) - F.row_number().over(Window.partitionBy("strategy", "ticker", held).orderBy("date")))
        .alias("grp"))
    last_date = weights.agg(F.max("date")).scalar()
    spells = marked.filter("held").groupBy("strategy", "ticker", "grp").agg(
        F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("bars"),
        F.product(1 + F.col("ret")).alias("growth"))
    return spells.select("strategy", "ticker", "start", "end", "bars", (F.col("growth") - 1).alias("pnl"),
                         (F.col("end") == last_date).alias("is_open"))


def trade_stats(spells: DataFrame) -> DataFrame:
    pnl = F.col("pnl")
    closed = ~F.col("is_open")
    win = closed & (pnl > 0)
    loss = closed & (pnl <= 0)
    s = spells.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("total_trades"), F.count_if(closed).alias("closed_trades"),
        F.count_if(F.col("is_open")).alias("open_trades"),
        F.sum(F.when(F.col("is_open"), pnl)).alias("open_pnl"),
        F.count_if(win).alias("wins"), F.max(F.when(closed, pnl)).alias("best"), F.min(F.when(closed, pnl)).alias("worst"),
        F.avg(F.when(win, pnl)).alias("avg_win"), F.avg(F.when(loss, pnl)).alias("avg_loss"),
        F.avg(F.when(win, F.col("bars"))).alias("avg_win_bars"), F.avg(F.when(loss, F.col("bars"))).alias("avg_loss_bars"),
        F.sum(F.when(win, pnl)).alias("gross_win"), F.sum(F.when(loss, pnl)).alias("gross_loss"),
        F.avg(F.when(closed, pnl)).alias("expectancy"))
    return s.select(
        "strategy", "total_trades", "closed_trades", "open_trades", "open_pnl",
        (100 * F.try_divide(F.col("wins"), F.col("closed_trades"))).alias("win_rate_pct"),
        (100 * F.col("best")).alias("best_trade_pct"), (100 * F.col("worst")).alias("worst_trade_pct"),
        (100 * F.col("avg_win")).alias("avg_winning_trade_pct"), (100 * F.col("avg_loss")).alias("avg_losing_trade_pct"),
        "avg_win_bars", "avg_loss_bars",
        F.try_divide(F.col("gross_win"), F.abs(F.col("gross_loss"))).alias("profit_factor"),
        F.try_divide(F.col("avg_win"), F.abs(F.col("avg_loss"))).alias("win_loss_ratio"),
        (100 * F.col("expectancy")).alias("expectancy_pct"))


def lookback_returns(equity: DataFrame, cash: float) -> DataFrame:
    """Month-to-date, year-to-date, 1-year, 3-year and since-inception returns at the last date."""
    last = equity.groupBy("strategy").agg(F.max("date").alias("end"), F.max_by("equity", "date").alias("end_eq"))
    e = equity.join(last, "strategy")

    def value_before(anchor) -> F.Column:
        return F.max_by(F.col("equity"), F.when(F.col("date") < anchor, F.col("date")))

    agg = e.groupBy("strategy", "end", "end_eq").agg(
        value_before(F.trunc("end", "month")).alias("m0"), value_before(F.trunc("end", "year")).alias("y0"),
        value_before(F.add_months("end", -12)).alias("y1"), value_before(F.add_months("end", -36)).alias("y3"))

    def ret(base) -> F.Column:
        return 100 * (F.col("end_eq") / F.coalesce(base, F.lit(cash)) - 1)

    return agg.select("strategy", ret(F.col("m0")).alias("mtd_return_pct"), ret(F.col("y0")).alias("ytd_return_pct"),
                      ret(F.col("y1")).alias("return_1y_pct"), ret(F.col("y3")).alias("return_3y_pct"),
                      ret(F.lit(cash)).alias("inception_return_pct"))


def lookback_comparison(equity: DataFrame, closes: DataFrame, cash: float) -> DataFrame:
    """Return of each strategy over the usual periods up to its last date, next to equal parts of all shares.

    A period starts at the strategy's latest date up to the end of the last month or year,
    or up to 3 to 60 months before its end; without such a date it is left out.  ``all``
    starts with ``cash`` at the first date.  A delisted share keeps its last close.
    """
    day = F.col("date")
    ends = equity.groupBy("strategy").agg(F.min("date").alias("first"), F.max("date").alias("end_date"), F.max_by("equity", "date").alias("last"))
    limits = {"mtd": F.date_sub(F.trunc("end_date", "month"), 1), "ytd": F.date_sub(F.trunc("end_date", "year"), 1)}
    limits |= {name: F.add_months("end_date", -months) for name, months in (("3m", 3), ("6m", 6), ("1y", 12), ("3y", 36), ("5y", 60))}
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), limit.alias("limit")) for name, limit in limits.items()]))
    bases = (equity.join(ends.select("strategy", "end_date", "last", periods.alias("p")), "strategy").where(day <= F.col("p.limit"))
             .groupBy("strategy", "p.period", "end_date", "last").agg(F.max("date").alias("base_date"), F.max_by("equity", "date").alias("start")))
    whole = ends.select("strategy", F.lit("all").alias("period"), "end_date", "last", F.col("first").alias("base_date"), F.lit(cash).alias("start"))
    spans = bases.unionByName(whole)
    known = closes.where("close is not null")
    # One row per strategy and period: this side stays small.
    dates = spans.select("base_date", "end_date").distinct()
    bought = known.where("close <> 0").join(F.broadcast(dates), day == F.col("base_date")).select("ticker", "base_date", "end_date", F.col("close").alias("paid"))
    latest = (known.join(F.broadcast(dates.select("end_date").distinct()), day <= F.col("end_date"))
              .groupBy("ticker", "end_date").agg(F.max_by("close", "date").alias("worth")))
    market = bought.join(latest, ["ticker", "end_date"]).groupBy("base_date", "end_date").agg((F.avg(F.col("worth") / F.col("paid")) - 1).alias("benchmark_ret"))
    return spans.join(market, ["base_date", "end_date"], "left").select(
        "strategy", "period", "base_date", "end_date", (F.col("last") / F.col("start") - 1).alias("ret"), "benchmark_ret",
        (F.col("last") / F.col("start") - 1 - F.col("benchmark_ret")).alias("excess"))


def benchmark_return(closes: DataFrame, equity: DataFrame) -> DataFrame:
    """Equal-weight buy-and-hold of every ticker over each strategy's span, in percent."""
    span = equity.groupBy("strategy").agg(F.min("date").alias("a"), F.max("date").alias("b"))
    valid = closes.filter(F.col("close").isNotNull())
    per = valid.join(span, (valid.date >= span.a) & (valid.date <= span.b)) \
        .groupBy("strategy", "ticker").agg((F.max_by("close", "date") / F.min_by("close", "date") - 1).alias("r"))
    return per.groupBy("strategy").agg((100 * F.avg("r")).alias("benchmark_return_pct"))


def performance_report(daily: DataFrame, weights: DataFrame, closes: DataFrame, returns: DataFrame,
                       fee: float = 0.005, cash: float = 1_000_000.0) -> DataFrame:
    """One wide row of report statistics per strategy."""
    eq = daily.select("strategy", "date", "ret", "equity")
    prev_equity = F.coalesce(F.lag("equity").over(Window.partitionBy("strategy").orderBy("date")), F.lit(cash))
    fees = daily.select("strategy", (fee * F.col("turnover") * prev_equity).alias("fee"), "gross")
    base = daily.groupBy("strategy").agg(
        F.min("date").alias("start"), F.max("date").alias("end"), F.count(F.lit(1)).alias("period_bars"),
        F.max_by("equity", "date").alias("end_value"))
    costs = fees.groupBy("strategy").agg(F.sum("fee").alias("total_fees_paid"),
                                         (100 * F.max("gross")).alias("max_gross_exposure_pct"))
    dd = pf.drawdowns(eq).select("strategy", (100 * F.abs("max_drawdown")).alias("max_drawdown_pct"),
                                 F.col("longest_underwater").alias("max_drawdown_duration_bars"))
    ratios = pf.risk_ratios(eq, cash)
    vc = pf.var_cvar(eq).select("strategy", (100 * F.col("var")).alias("var_5_pct"), (100 * F.col("cvar")).alias("cvar_5_pct"))
    years = pf.period_returns(eq).filter(F.col("kind") == "year")
    annual = years.groupBy("strategy").agg((100 * F.avg("value")).alias("mean_annual_return_pct"),
                                           (100 * F.min("value")).alias("min_annual_return_pct"),
                                           (100 * F.max("value")).alias("max_annual_return_pct"))
    trades = trade_stats(holding_spells(weights, returns))
    out = base.select("strategy", "start", "end", "period_bars", F.lit(cash).alias("start_value"), "end_value",
                      (100 * (F.col("end_value") / cash - 1)).alias("total_return_pct"))
    for part in (benchmark_return(closes, eq), costs, dd, trades, ratios, vc, annual, lookback_returns(eq, cash)):
        out = out.join(part, "strategy", "left")
    return out
