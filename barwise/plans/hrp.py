"""Risk-parity jobs over quarterly trailing windows of the normalised panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.operators import clean
from barwise.operators import hrp
from barwise.plans import panel
from barwise.plans.panel import BARS_SQL, LAST_TRADING_DATES_SQL, SPLITS_SQL, TRAILING_WINDOW_SQL
from barwise.session import materialize

WINDOW_DAYS = 250
LOG = logging.getLogger(__name__)


def window_returns(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    bars = panel.normalized(spark, root)
    return hrp.window_returns(clean.trailing_window(bars, clean.quarter_starts(bars), days), days=days)


def sample_covariance(spark: SparkSession, root: str) -> DataFrame:
    return hrp.sample_covariance(window_returns(spark, root))


def cap_weights(spark: SparkSession, root: str, cap: float = 0.10) -> DataFrame:
    """Inverse-variance weights of each quarterly window, capped at ``cap``."""
    return hrp.cap_weights(hrp.inverse_variance_weights(window_returns(spark, root)), cap)


def asset_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster tree of the shares at each rebalance date, from their shrunk covariance."""
    returns = materialize(window_returns(spark, root))
    return hrp.asset_clusters(hrp.ledoit_wolf(returns, hrp.sample_covariance(returns)))


def hrp_forced_exits(spark: SparkSession, root: str, days: int = WINDOW_DAYS) -> DataFrame:
    """When the held book must sell a ticker: on its last trading date or on the trading date before a split."""
    bars = panel.normalized(spark, root)
    ends = clean.quarter_starts(bars)
    last = (clean.last_trading_dates(panel.bars(spark, root)).where("not is_panel_end")
            .select("ticker", F.col("last_date").alias("date"), F.lit("delisting").alias("reason")))
    calendar = clean.panel_dates(bars).select("date", F.lag("date").over(Window.orderBy("date")).alias("before"))
    events = panel.splits(spark, root).join(bars.select("ticker", "date"), ["ticker", "date"], "left_semi")
    split = (events.join(calendar, "date").where("before is not null")
             .select("ticker", F.col("before").alias("date"), F.lit("split").alias("reason")))
    held = hrp.held_assets(clean.trailing_window(bars, ends, days), days=days)
    return hrp.forced_sales(held, last.unionByName(split), ends)


def rolling_hrp_weights(spark: SparkSession, root: str, cap: float = 0.10) -> DataFrame:
    """Quarterly HRP weights from Ledoit-Wolf shrunk covariance, capped at ``cap``."""
    returns = materialize(window_returns(spark, root))
    cov = hrp.ledoit_wolf(returns, hrp.sample_covariance(returns))
    return hrp.cap_weights(hrp.hrp_weights(cov), cap)


def forced_exits(spark: SparkSession, root: str) -> DataFrame:
    """``ticker, exit_date``: a ticker's last trading date (unless it trades to the
    panel end) and the trading date before each recorded split."""
    bars = panel.normalized(spark, root)
    last = clean.last_trading_dates(bars).filter(~F.col("is_panel_end")).select("ticker",
                                                                               F.col("last_date").alias("exit_date"))
    prev = F.lag("date").over(Window.partitionBy("ticker").orderBy("date"))
    before = (bars.select("ticker", "date", prev.alias("prev_date"))
              .join(panel.splits(spark, root).select("ticker", "date"), ["ticker", "date"], "left_semi")
              .filter(F.col("prev_date").isNotNull()).select("ticker", F.col("prev_date").alias("exit_date")))
    return last.unionByName(before).distinct()


def rolling_hrp(spark: SparkSession, root: str, cap: float = 0.10, fee: float = 0.0003) -> DataFrame:
    """Daily return, turnover and growth of the held quarterly HRP portfolio,
    holdings sold to cash at delisting and the day before a split."""
    weights = materialize(rolling_hrp_weights(spark, root, cap))
    prices = panel.normalized(spark, root).select("ticker", "date", "close")
    return hrp.held_backtest(weights, prices, fee, forced_exits(spark, root))


def hrp_transactions(spark: SparkSession, root: str, cap: float = 0.10, cash: float = 1_000_000.0, fee: float = 0.0003) -> DataFrame:
    """Purchases and sales of the held risk-parity book with their commissions; the totals are logged."""
    weights = materialize(rolling_hrp_weights(spark, root, cap))
    prices = panel.normalized(spark, root).select("ticker", "date", "close")
    trades = materialize(hrp.transactions(weights, hrp_forced_exits(spark, root), prices, cash, fee))
    LOG.info("%d transactions, turnover %s, commission %s", *hrp.trading_costs(trades).first())
    return trades


# ---------------------------------------------------------------- DuckDB statements of the same results

_RETURNS = f"""
w AS ({TRAILING_WINDOW_SQL}),
nd AS (SELECT end_date, count(DISTINCT date) AS n_dates FROM w GROUP BY end_date HAVING count(DISTINCT date) >= 125),
ok AS (SELECT w.end_date, w.ticker FROM w JOIN nd USING (end_date) GROUP BY ALL
       HAVING count(*) FILTER (w.close <> 0 OR w.close IS NOT NULL AND w.date = w.end_date) = any_value(nd.n_dates)),
r AS (SELECT w.end_date, w.ticker, w.date,
             w.close / nullif(lag(w.close) OVER (PARTITION BY w.end_date, w.ticker ORDER BY w.date), 0) - 1 AS ret
      FROM w SEMI JOIN ok ON ok.end_date = w.end_date AND ok.ticker = w.ticker)
"""

HRP_FORCED_EXITS_SQL = f"""
WITH w AS ({TRAILING_WINDOW_SQL}), bars AS ({BARS_SQL}), cal AS (SELECT DISTINCT date FROM bars),
c AS (SELECT end_date, count(DISTINCT date) AS n FROM w GROUP BY ALL),
held AS (SELECT end_date, ticker FROM w JOIN c USING (end_date) GROUP BY end_date, ticker, n
         HAVING CASE WHEN n >= 125 THEN count(*) FILTER (close <> 0 OR close IS NOT NULL AND date = end_date) = n ELSE count(close) FILTER (date = end_date) > 0 END),
e AS (SELECT end_date, lead(end_date) OVER (ORDER BY end_date) AS until FROM (SELECT DISTINCT end_date FROM w)),
x AS (SELECT ticker, last_date AS date, 'delisting' AS reason FROM ({LAST_TRADING_DATES_SQL}) WHERE NOT is_panel_end
      UNION ALL
      SELECT s.ticker, (SELECT max(cal.date) FROM cal WHERE cal.date < s.date), 'split'
      FROM ({SPLITS_SQL}) s SEMI JOIN bars b ON b.ticker = s.ticker AND b.date = s.date)
SELECT x.ticker, x.date, x.reason
FROM x JOIN e ON x.date > e.end_date AND (e.until IS NULL OR x.date <= e.until)
SEMI JOIN held h ON h.end_date = e.end_date AND h.ticker = x.ticker
QUALIFY row_number() OVER (PARTITION BY x.ticker, e.end_date ORDER BY x.date, x.reason) = 1
"""

SAMPLE_COVARIANCE_SQL = f"""
WITH {_RETURNS}
SELECT x.end_date, x.ticker AS a, y.ticker AS b, covar_samp(x.ret, y.ret) * 252 AS cov
FROM r x JOIN r y ON x.end_date = y.end_date AND x.date = y.date
WHERE x.ret IS NOT NULL AND y.ret IS NOT NULL
GROUP BY ALL
"""

CAP_WEIGHTS_SQL = f"""
WITH {_RETURNS},
v AS (SELECT end_date AS date, ticker, var_samp(ret) AS v FROM r GROUP BY ALL HAVING var_samp(ret) > 0),
iv AS (SELECT date, ticker, (1 / v) / sum(1 / v) OVER (PARTITION BY date) AS weight FROM v),
s AS (SELECT *, sum(CASE WHEN weight > 0.1 THEN weight - 0.1 ELSE 0 END) OVER (PARTITION BY date) AS excess,
             sum(CASE WHEN weight < 0.1 THEN weight ELSE 0 END) OVER (PARTITION BY date) AS below FROM iv),
c AS (SELECT date, ticker, CASE WHEN weight > 0.1 THEN 0.1
                                WHEN weight < 0.1 AND below > 0 THEN weight + excess * weight / below
                                ELSE weight END AS w FROM s)
SELECT date, ticker, w / sum(w) OVER (PARTITION BY date) AS weight FROM c
"""
