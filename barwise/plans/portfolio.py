"""Backtest jobs: weekly model signals to target weights, daily strategy returns
and the statistics of a backtest report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import clean
from barwise.operators import portfolio as pf
from barwise.operators.strategy import check_signals
from barwise.plans import panel
from barwise.plans.panel import BARS_SQL, NORMALIZED_SQL
from barwise.session import materialize
from barwise.sources.tables import read_table


def target_weights(spark: SparkSession, root: str) -> DataFrame:
    bars = panel.bars(spark, root)
    cal = pf.trading_calendar(bars)
    signals = pf.clean_signals(read_table(spark, root, "trade_signals"), cal)
    return pf.carry_weights(pf.equal_weights(signals), bars, cal, clean.last_trading_dates(bars))


def backtest(spark: SparkSession, root: str, fee: float = 0.005, cash: float = 1_000_000.0) -> DataFrame:
    """Daily ``ret``, ``equity``, ``turnover`` and gross exposure per strategy."""
    bars = panel.bars(spark, root)
    cal = pf.trading_calendar(bars)
    returns = pf.ticker_returns(panel.normalized(spark, root))
    return pf.rebalanced_returns(target_weights(spark, root), returns, cal, fee, cash)


def portfolio_returns(spark: SparkSession, root: str, fee: float = 0.005, cash: float = 1_000_000.0) -> DataFrame:
    return backtest(spark, root, fee, cash).select("strategy", "date", "ret", "equity")


def returns_once(spark: SparkSession, root: str) -> DataFrame:
    """Daily strategy returns written once to the checkpoint folder; the statistics
    below read them in several branches."""
    return materialize(portfolio_returns(spark, root))


def lookback_returns(spark: SparkSession, root: str, cash: float = 1_000_000.0) -> DataFrame:
    """Each strategy's return over the usual look-back periods, next to holding all shares in equal parts."""
    from barwise.operators import report
    return report.lookback_comparison(returns_once(spark, root), panel.normalized(spark, root).select("ticker", "date", "close"), cash)


def drawdowns(spark: SparkSession, root: str) -> DataFrame:
    return pf.drawdowns(returns_once(spark, root))


def risk_ratios(spark: SparkSession, root: str) -> DataFrame:
    return pf.risk_ratios(returns_once(spark, root))


def var_cvar(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    return pf.var_cvar(returns_once(spark, root), alpha)


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    return pf.period_returns(returns_once(spark, root))


def rolling_risk(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return pf.rolling_risk(returns_once(spark, root), n)


def position_stats(spark: SparkSession, root: str) -> DataFrame:
    return pf.position_stats(materialize(target_weights(spark, root)))


def top_weights(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return pf.top_weights(target_weights(spark, root), k)


# ---------------------------------------------------------------- DuckDB statements of the same results

TARGET_WEIGHTS_SQL = f"""
WITH bars AS ({BARS_SQL}),
cal AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM (SELECT DISTINCT date FROM bars)),
sig AS (SELECT strategy, signal_date, ticker, coalesce(max(signal), 0) AS signal FROM trade_signals GROUP BY ALL),
eff AS (SELECT s.*, (SELECT min(c.date) FROM cal c WHERE c.date >= s.signal_date) AS rd FROM sig s),
eff2 AS (SELECT * FROM eff WHERE rd IS NOT NULL QUALIFY signal_date = max(signal_date) OVER (PARTITION BY strategy, rd)),
tw AS (SELECT strategy, rd, ticker,
              CASE WHEN signal = 1 THEN 1.0 / sum(CASE WHEN signal = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY strategy, rd)
                   ELSE 0.0 END AS w FROM eff2),
rds AS (SELECT DISTINCT strategy, rd FROM tw),
act AS (SELECT s.strategy, c.date, (SELECT max(r.rd) FROM rds r WHERE r.strategy = s.strategy AND r.rd <= c.date) AS active
        FROM (SELECT DISTINCT strategy FROM tw) s CROSS JOIN cal c),
lt AS (SELECT ticker, max(CASE WHEN close IS NOT NULL THEN date END) AS last_date FROM bars GROUP BY ticker),
g AS (SELECT a.strategy, b.date, b.ticker, a.active FROM (SELECT DISTINCT date, ticker FROM bars) b JOIN act a USING (date))
SELECT g.strategy, g.date, g.ticker,
       CASE WHEN lt.last_date IS NOT NULL AND lt.last_date <> (SELECT max(date) FROM bars) AND g.date >= lt.last_date
            THEN 0.0 ELSE coalesce(tw.w, 0.0) END AS weight
FROM g LEFT JOIN tw ON tw.strategy = g.strategy AND tw.rd = g.active AND tw.ticker = g.ticker
LEFT JOIN lt ON lt.ticker = g.ticker
"""

PORTFOLIO_RETURNS_SQL = f"""
WITH tw AS ({TARGET_WEIGHTS_SQL}), n AS ({NORMALIZED_SQL}),
cal AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date FROM (SELECT DISTINCT date FROM n)),
r AS (SELECT ticker, date, coalesce(close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1, 0.0) AS ret
      FROM n),
sh AS (SELECT tw.strategy, cal.next_date AS date, tw.ticker, tw.weight AS w_prev
       FROM tw JOIN cal USING (date) WHERE cal.next_date IS NOT NULL),
j AS (SELECT coalesce(a.strategy, b.strategy) AS strategy, coalesce(a.date, b.date) AS date,
             coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.weight, 0.0) AS w, coalesce(b.w_prev, 0.0) AS wp
      FROM tw a FULL JOIN sh b ON a.strategy = b.strategy AND a.date = b.date AND a.ticker = b.ticker),
d AS (SELECT j.strategy, j.date, sum(wp * coalesce(r.ret, 0.0)) - 0.005 * sum(abs(w - wp)) AS ret
      FROM j LEFT JOIN r USING (ticker, date) GROUP BY ALL),
d2 AS (SELECT d.* FROM d SEMI JOIN (SELECT DISTINCT strategy, date FROM tw) o USING (strategy, date))
SELECT strategy, date, ret,
       1000000.0 * product(1 + ret) OVER (PARTITION BY strategy ORDER BY date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
FROM d2
"""

_PR = f"pr AS ({PORTFOLIO_RETURNS_SQL})"
_DD = """
dd AS (SELECT *, equity / max(equity) OVER (PARTITION BY strategy ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown FROM pr),
isl AS (SELECT strategy, drawdown < 0 AS under,
               row_number() OVER (PARTITION BY strategy ORDER BY date)
               - row_number() OVER (PARTITION BY strategy, drawdown < 0 ORDER BY date) AS grp FROM dd),
spl AS (SELECT strategy, grp, count(*) AS len FROM isl WHERE under GROUP BY ALL),
mdd AS (SELECT d.strategy, least(min(d.drawdown), 0.0) AS max_drawdown,
               coalesce((SELECT max(len) FROM spl WHERE spl.strategy = d.strategy), 0) AS longest_underwater
        FROM dd d GROUP BY d.strategy)
"""

DRAWDOWNS_SQL = f"WITH {_PR}, {_DD} SELECT strategy, max_drawdown, longest_underwater FROM mdd"

RISK_RATIOS_SQL = f"""
WITH {_PR}, {_DD},
s AS (SELECT strategy, avg(ret) AS m, stddev_samp(ret) AS sd, stddev_samp(CASE WHEN ret < 0 THEN ret END) AS sd_neg,
             sum(CASE WHEN ret > 0 THEN ret END) AS gains, sum(CASE WHEN ret < 0 THEN ret END) AS losses,
             count(ret) AS bars, arg_max(equity, date) AS end_equity,
             skewness(ret) * (count(ret) - 2) / sqrt(count(ret) * (count(ret) - 1)) AS skew,
             kurtosis_pop(ret) AS kurt
      FROM pr GROUP BY strategy)
SELECT s.strategy, s.m / nullif(s.sd, 0) * sqrt(252) AS sharpe, s.m / nullif(s.sd_neg, 0) * sqrt(252) AS sortino,
       (pow(s.end_equity / 1000000.0, 252.0 / s.bars) - 1) / nullif(abs(mdd.max_drawdown), 0) AS calmar,
       coalesce(s.gains, 0.0) / nullif(abs(s.losses), 0) AS omega, 100 * s.sd AS volatility, s.skew, s.kurt
FROM s JOIN mdd USING (strategy)
"""

VAR_CVAR_SQL = f"""
WITH {_PR}, v AS (SELECT strategy, quantile_cont(ret, 0.05) AS var FROM pr GROUP BY strategy)
SELECT v.strategy, v.var, (SELECT avg(ret) FROM pr WHERE pr.strategy = v.strategy AND pr.ret <= v.var) AS cvar FROM v
"""


def _period_sql(kind: str, start: str, step: str, compound: bool) -> str:
    value = "product(1 + ret) - 1" if compound else "sum(ret)"
    return f"""
SELECT g.strategy, '{kind}' AS kind, g.period_start, coalesce(a.value, 0.0) AS value
FROM (SELECT strategy, CAST(unnest(generate_series(min({start}), max({start}), INTERVAL {step})) AS DATE) AS period_start
      FROM pr GROUP BY strategy) g
LEFT JOIN (SELECT strategy, {start} AS period_start, {value} AS value FROM pr GROUP BY ALL) a
  ON a.strategy = g.strategy AND a.period_start = g.period_start
"""


PERIOD_RETURNS_SQL = f"""
WITH {_PR}
{_period_sql('year', "CAST(date_trunc('year', date) AS DATE)", '1 YEAR', True)}
UNION ALL {_period_sql('month', "CAST(date_trunc('month', date) AS DATE)", '1 MONTH', True)}
UNION ALL {_period_sql('week_sum', "CAST(date_trunc('week', date) AS DATE)", '7 DAY', False)}
UNION ALL {_period_sql('month_sum', "CAST(date_trunc('month', date) AS DATE)", '1 MONTH', False)}
"""

ROLLING_RISK_SQL = f"""
WITH {_PR},
w AS (SELECT strategy, date,
             CASE WHEN count(ret) OVER x = 100 THEN avg(ret) OVER x END AS m,
             CASE WHEN count(ret) OVER x = 100 THEN stddev_samp(ret) OVER x END AS sd
      FROM pr WINDOW x AS (PARTITION BY strategy ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW))
SELECT strategy, date, m / nullif(sd, 0) * sqrt(252) AS rolling_sharpe, sd * sqrt(252) AS rolling_vol FROM w
"""

POSITION_STATS_SQL = f"""
WITH tw AS ({TARGET_WEIGHTS_SQL}),
k AS (SELECT strategy, date, count(*) FILTER (WHERE weight > 0) AS k FROM tw GROUP BY ALL),
s AS (SELECT strategy, avg(k) AS mean_positions, min(k) AS min_positions,
             min(CASE WHEN k > 0 THEN k END) AS min_nonzero_positions, max(k) AS max_positions FROM k GROUP BY strategy),
t AS (SELECT strategy, ticker, avg(weight) AS mean_weight, median(weight) AS median_weight,
             stddev_samp(weight) AS std_weight FROM tw GROUP BY ALL)
SELECT t.*, s.mean_positions, s.min_positions, s.min_nonzero_positions, s.max_positions FROM t JOIN s USING (strategy)
"""

TOP_WEIGHTS_SQL = f"""
WITH tw AS ({TARGET_WEIGHTS_SQL}),
r AS (SELECT strategy, date, CAST(row_number() OVER (PARTITION BY strategy, date ORDER BY weight DESC, ticker) AS INTEGER)
             AS rank, ticker, weight FROM tw WHERE weight > 0)
SELECT * FROM r WHERE rank <= 10
"""


def performance_report(spark: SparkSession, root: str, fee: float = 0.005, cash: float = 1_000_000.0) -> DataFrame:
    """All report statistics, one wide row per strategy."""
    from barwise.operators import report
    norm = panel.normalized(spark, root)
    daily = materialize(backtest(spark, root, fee, cash))
    weights = materialize(target_weights(spark, root))
    return report.performance_report(daily, weights, norm.select("ticker", "date", "close"), pf.ticker_returns(norm),
                                     fee, cash)


def strategy_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as ``(strategy, metric, value)`` text rows, the layout of the landed report files."""
    from barwise.sources.reports import metric_rows
    return metric_rows(performance_report(spark, root))


def write_strategy_reports(spark: SparkSession, root: str, out: str) -> None:
    """Write one CSV report per strategy under ``out``."""
    from barwise.sources.reports import write_reports
    write_reports(strategy_report(spark, root), out)


def check_trade_signals(spark: SparkSession, root: str) -> DataFrame:
    """Signals that break the strategy interface, with what is wrong with them."""
    return check_signals(read_table(spark, root, "trade_signals"), panel.bars(spark, root))


def trade_log(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of each strategy with entry, exit, holding time and return before fees."""
    return pf.trades(target_weights(spark, root), panel.normalized(spark, root))


def compare_reports(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    from barwise.sources.reports import best_reports, typed_reports
    return best_reports(typed_reports(read_table(spark, root, "strategy_report_rows")), k)


COMPARE_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT ON (report_file, line_no) * FROM strategy_report_rows),
w AS (SELECT report_file, max(CASE WHEN metric = 'Total Return [%]' THEN value END) AS tr,
             max(CASE WHEN metric = 'Sharpe Ratio' THEN value END) AS sh,
             max(CASE WHEN metric = 'Max Drawdown [%]' THEN value END) AS md,
             max(CASE WHEN metric = 'Period' THEN value END) AS pd FROM r GROUP BY report_file),
t AS (SELECT regexp_replace(report_file, '\\.csv$', '') AS strategy,
             CASE WHEN lower(trim(tr)) IN ('nan', '-nan', '+nan') THEN NULL ELSE TRY_CAST(trim(tr) AS DOUBLE) END AS total_return,
             CASE WHEN lower(trim(sh)) IN ('nan', '-nan', '+nan') THEN NULL ELSE TRY_CAST(trim(sh) AS DOUBLE) END AS sharpe,
             CASE WHEN lower(trim(md)) IN ('nan', '-nan', '+nan') THEN NULL ELSE TRY_CAST(trim(md) AS DOUBLE) END AS max_drawdown,
             TRY_CAST(nullif(regexp_extract(pd, '^\\s*(-?[0-9]+) days', 1), '') AS INTEGER) AS period_days FROM w),
k AS (SELECT CAST(row_number() OVER (ORDER BY total_return DESC NULLS LAST, strategy) AS INTEGER) AS rank, * FROM t)
SELECT * FROM k WHERE rank <= 3
"""

LOOKBACK_RETURNS_SQL = f"""
WITH {_PR}, n AS ({NORMALIZED_SQL}),
e AS (SELECT strategy, min(date) AS first_date, max(date) AS end_date, arg_max(equity, date) AS last FROM pr GROUP BY ALL),
a AS (SELECT *, 'mtd' AS period, CAST(date_trunc('month', end_date) - INTERVAL 1 DAY AS DATE) AS lim FROM e
      UNION ALL SELECT *, 'ytd', CAST(date_trunc('year', end_date) - INTERVAL 1 DAY AS DATE) FROM e
      UNION ALL SELECT *, '3m', CAST(end_date - INTERVAL 3 MONTH AS DATE) FROM e
      UNION ALL SELECT *, '6m', CAST(end_date - INTERVAL 6 MONTH AS DATE) FROM e
      UNION ALL SELECT *, '1y', CAST(end_date - INTERVAL 1 YEAR AS DATE) FROM e
      UNION ALL SELECT *, '3y', CAST(end_date - INTERVAL 3 YEAR AS DATE) FROM e
      UNION ALL SELECT *, '5y', CAST(end_date - INTERVAL 5 YEAR AS DATE) FROM e),
b AS (SELECT a.strategy, period, max(pr.date) AS base_date, a.end_date, last, arg_max(equity, pr.date) AS start
      FROM a JOIN pr ON pr.strategy = a.strategy AND pr.date <= a.lim GROUP BY a.strategy, period, a.end_date, last
      UNION ALL SELECT strategy, 'all', first_date, end_date, last, 1000000 FROM e),
m AS (SELECT base_date, end_date, avg(worth / close) - 1 AS ret
      FROM (SELECT d.*, n.close, (SELECT arg_max(l.close, l.date) FROM n l
                                  WHERE l.ticker = n.ticker AND l.date <= d.end_date AND l.close IS NOT NULL) AS worth
            FROM (SELECT DISTINCT base_date, end_date FROM b) d JOIN n ON n.date = d.base_date WHERE n.close <> 0) GROUP BY ALL)
SELECT strategy, period, base_date, end_date, last / start - 1 AS ret, m.ret AS benchmark_ret, last / start - 1 - m.ret AS excess
FROM b LEFT JOIN m USING (base_date, end_date)
"""

CHECK_TRADE_SIGNALS_SQL = f"""
WITH bars AS ({BARS_SQL}),
g AS (SELECT strategy, signal_date, ticker, count(*) AS n, bool_or(signal IS NULL) AS missing,
             coalesce(bool_or(signal NOT IN (-1, 0, 1)), false) AS bad, count(DISTINCT signal) AS kinds
      FROM trade_signals GROUP BY ALL)
SELECT strategy, signal_date, ticker, problem, n FROM (
  SELECT *, 'null_signal' AS problem FROM g WHERE missing
  UNION ALL SELECT *, 'bad_value' FROM g WHERE bad
  UNION ALL SELECT *, 'conflict' FROM g WHERE kinds > 1
  UNION ALL SELECT *, 'unknown_ticker' FROM g WHERE ticker NOT IN (SELECT ticker FROM bars)
  UNION ALL SELECT *, 'no_trading_day' FROM g WHERE signal_date NOT IN (SELECT date FROM bars WHERE date IS NOT NULL))
"""

TRADE_LOG_SQL = f"""
WITH w AS ({TARGET_WEIGHTS_SQL}), p AS ({NORMALIZED_SQL}),
h AS (SELECT w.*, close, weight > 0 AS held FROM w LEFT JOIN p USING (ticker, date)),
r AS (SELECT *, row_number() OVER s - row_number() OVER (PARTITION BY strategy, ticker, held ORDER BY date) AS run,
             lead(date) OVER s AS next_date, lead(close) OVER s AS next_close
      FROM h WINDOW s AS (PARTITION BY strategy, ticker ORDER BY date))
SELECT strategy, ticker, min(date) AS entry_date, arg_max(coalesce(next_date, DATE '0001-01-01'), date) AS exit_date,
       first(close ORDER BY date) AS entry_price,
       last(CASE WHEN next_date IS NULL THEN close ELSE next_close END ORDER BY date) AS exit_price, count(*) AS bars
FROM r WHERE held GROUP BY strategy, ticker, run
"""
TRADE_LOG_SQL = f"""
SELECT strategy, ticker, entry_date, nullif(exit_date, DATE '0001-01-01') AS exit_date, entry_price, exit_price,
       exit_price / nullif(entry_price, 0) - 1 AS ret, bars FROM ({TRADE_LOG_SQL})
"""
