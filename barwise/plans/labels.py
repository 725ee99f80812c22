"""Jobs for recursive indicators, CUSUM events and triple-barrier labels.

``barrier_hit_rate_by_ticker`` is the headline question of the project: after
a significant move, how often does each ticker reach its profit barrier before
its stop within 10 bars?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import labels as lb
from barwise.operators.recursive import series_kernel
from barwise.plans import panel
from barwise.plans.panel import NORMALIZED_SQL

EMA_OUTPUTS = ["ema_10", "ema_20", "ema_50", "ema_100", "ema_200",
               "close_to_ema_10", "close_to_ema_20", "close_to_ema_50", "close_to_ema_100", "close_to_ema_200",
               "macd", "macd_signal", "macd_hist", "macd_state", "macd_hist_rising", "pvo", "pvo_signal", "pvo_hist"]
WILDER_OUTPUTS = ["rsi_5", "rsi_7", "rsi_14", "rsi_21", "rsi_30", "rsi_50", "atr_5", "atr_7", "atr_14", "atr_21",
                  "plus_di_14", "minus_di_14", "adx_14", "adx_strength_14"]
KAMA_OUTPUTS = ["kama_30", "close_to_kama_30"]


def ema_features(spark: SparkSession, root: str) -> DataFrame:
    out = series_kernel(panel.normalized(spark, root), EMA_OUTPUTS)
    return out.select("ticker", "date", "ema_20", "close_to_ema_20", "macd", "macd_signal", "macd_hist",
                      "macd_state", "macd_hist_rising", "pvo", "pvo_signal")


def rsi_atr_adx(spark: SparkSession, root: str) -> DataFrame:
    out = series_kernel(panel.normalized(spark, root), ["rsi_14", "atr_14", "plus_di_14", "minus_di_14", "adx_14"])
    return out.select("ticker", "date", "rsi_14", "atr_14", "plus_di_14", "minus_di_14", "adx_14")


def kama_feature(spark: SparkSession, root: str) -> DataFrame:
    return series_kernel(panel.normalized(spark, root), KAMA_OUTPUTS).select("ticker", "date", *KAMA_OUTPUTS)


def cusum_events(spark: SparkSession, root: str, threshold: float = 0.005) -> DataFrame:
    out = series_kernel(panel.normalized(spark, root), ["cusum_event"], cusum_threshold=threshold)
    return out.select("ticker", "date", "cusum_event")


def cusum_event_rate(spark: SparkSession, root: str, threshold: float = 0.005) -> DataFrame:
    """Rows per CUSUM event value (-1, 0, 1) and the share of bars that are events."""
    return lb.event_rate(cusum_events(spark, root, threshold))


def labelled(spark: SparkSession, root: str, horizons=lb.HORIZONS) -> DataFrame:
    """Normalised bars with ``atr_14``, ``cusum_event`` and every ``tbm_*`` label.

    The kernel passes the bar columns through, so the label window reuses the
    kernel's partitioning by ticker instead of joining back to the bars.
    """
    bars = panel.normalized(spark, root)
    marked = series_kernel(bars, ["atr_14", "rsi_14", "cusum_event"], keep=["open", "high", "low", "close", "volume"])
    return lb.triple_barrier(marked, horizons)


def triple_barrier_labels(spark: SparkSession, root: str) -> DataFrame:
    return labelled(spark, root).select("ticker", "date", "tbm_2d", "tbm_10d", "tbm_60d", "tbm_friday")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return lb.label_distribution(labelled(spark, root))


def barrier_hit_rate_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return lb.hit_rate_by_key(labelled(spark, root, horizons=(10,)), "tbm_10d")


# ---------------------------------------------------------------- DuckDB statements of the same results
# The recurrences are carried row by row with a recursive CTE joined on the
# next row number of the same ticker.

def _ema_step(x: str, prev: str, nn: str, cs: str, n: int, alpha: float | None = None) -> str:
    a = 2.0 / (n + 1) if alpha is None else alpha
    return (f"CASE WHEN {prev} IS NULL THEN (CASE WHEN {nn} = {n} AND {x} IS NOT NULL THEN {cs} / {n} END) "
            f"WHEN {x} IS NULL THEN {prev} ELSE {prev} + {a!r} * ({x} - {prev}) END")


_CUSUM_UP = "greatest(0.0, r.up + b.ret)"
_CUSUM_DN = "least(0.0, r.dn + b.ret)"

LABEL_TOUCHES_CTE = f"""
n AS ({NORMALIZED_SQL}),
b AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret,
             tr, count(tr) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS tr_n,
             sum(tr) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) AS tr_s
      FROM (SELECT *, CASE WHEN lag(close) OVER (PARTITION BY ticker ORDER BY date) IS NULL
                              AND row_number() OVER (PARTITION BY ticker ORDER BY date) = 1 THEN high - low
                           ELSE greatest(high - low, abs(high - lag(close) OVER (PARTITION BY ticker ORDER BY date)),
                                         abs(low - lag(close) OVER (PARTITION BY ticker ORDER BY date))) END AS tr
            FROM n)),
rec AS (
  SELECT ticker, rn, 0.0::DOUBLE AS up, 0.0::DOUBLE AS dn, 0 AS cusum_event,
         CASE WHEN tr_n = 14 AND tr IS NOT NULL THEN tr_s / 14 END AS atr_14
  FROM b WHERE rn = 1
  UNION ALL
  SELECT b.ticker, b.rn,
         CASE WHEN b.ret IS NULL THEN r.up WHEN {_CUSUM_UP} > 0.005 OR {_CUSUM_DN} < -0.005 THEN 0.0 ELSE {_CUSUM_UP} END,
         CASE WHEN b.ret IS NULL THEN r.dn WHEN {_CUSUM_UP} > 0.005 OR {_CUSUM_DN} < -0.005 THEN 0.0 ELSE {_CUSUM_DN} END,
         CASE WHEN b.ret IS NULL THEN 0 WHEN {_CUSUM_UP} > 0.005 THEN 1 WHEN {_CUSUM_DN} < -0.005 THEN -1 ELSE 0 END,
         {_ema_step('b.tr', 'r.atr_14', 'b.tr_n', 'b.tr_s', 14, 1 / 14)}
  FROM rec r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1),
m AS (SELECT b.ticker, b.date, b.close, rec.atr_14, rec.cusum_event,
             list({{'c': b.close}}) OVER (PARTITION BY b.ticker ORDER BY b.date
                  ROWS BETWEEN 1 FOLLOWING AND 60 FOLLOWING) AS path
      FROM b JOIN rec USING (ticker, rn)),
t AS (SELECT *, coalesce(list_position(list_transform(path, lambda p: p.c >= close + 2 * atr_14), true), 0) AS up_at,
             coalesce(list_position(list_transform(path, lambda p: p.c <= close - 2 * atr_14), true), 0) AS dn_at
      FROM m)
"""


def _label(h: str) -> str:
    up = f"(up_at > 0 AND up_at <= {h})"
    dn = f"(dn_at > 0 AND dn_at <= {h})"
    return (f"CASE WHEN cusum_event = 0 THEN 0 WHEN {up} AND (NOT {dn} OR up_at <= dn_at) THEN 1 "
            f"WHEN {dn} THEN -1 ELSE 0 END")


_LABELS = ", ".join([f"{_label(str(h))} AS tbm_{h}d" for h in lb.HORIZONS]
                    + [f"{_label('greatest(0, 4 - (isodow(date) - 1))')} AS tbm_friday"])

CUSUM_EVENTS_SQL = f"WITH RECURSIVE {LABEL_TOUCHES_CTE} SELECT ticker, date, CAST(cusum_event AS INTEGER) AS cusum_event FROM m"

TRIPLE_BARRIER_LABELS_SQL = f"""
WITH RECURSIVE {LABEL_TOUCHES_CTE}, l AS (SELECT ticker, date, cusum_event, {_LABELS} FROM t)
SELECT ticker, date, CAST(tbm_2d AS INTEGER) AS tbm_2d, CAST(tbm_10d AS INTEGER) AS tbm_10d,
       CAST(tbm_60d AS INTEGER) AS tbm_60d, CAST(tbm_friday AS INTEGER) AS tbm_friday
FROM l
"""

_LABEL_NAMES = [f"tbm_{h}d" for h in lb.HORIZONS] + ["tbm_friday"]

LABEL_DISTRIBUTION_SQL = f"""
WITH RECURSIVE {LABEL_TOUCHES_CTE}, l AS (SELECT {_LABELS} FROM t),
u AS (UNPIVOT l ON {', '.join(_LABEL_NAMES)} INTO NAME label VALUE class),
c AS (SELECT label, CAST(class AS INTEGER) AS class, count(*) AS n FROM u WHERE class IS NOT NULL GROUP BY ALL)
SELECT label, class, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY label), 2) AS pct FROM c
"""

BARRIER_HIT_RATE_BY_TICKER_SQL = f"""
WITH RECURSIVE {LABEL_TOUCHES_CTE}, l AS (SELECT ticker, cusum_event, {_label('10')} AS tbm_10d FROM t),
c AS (SELECT ticker, CAST(tbm_10d AS INTEGER) AS tbm_10d, count(*) AS n FROM l WHERE cusum_event <> 0 GROUP BY ALL)
SELECT ticker, tbm_10d, n, n / sum(n) OVER (PARTITION BY ticker) AS share FROM c
"""


def _seeded(x: str, prev: str, cnt_prev: str, sum_prev: str, n: int, alpha: float) -> str:
    """One smoothing step whose seed is the mean of the first n non-null inputs,
    with the running count and sum of inputs carried as state."""
    return (f"CASE WHEN {prev} IS NULL THEN (CASE WHEN {x} IS NOT NULL AND {cnt_prev} + 1 = {n} "
            f"THEN ({sum_prev} + {x}) / {n} END) WHEN {x} IS NULL THEN {prev} "
            f"ELSE {prev} + {alpha!r} * ({x} - {prev}) END")


def _cnt(x: str, cnt_prev: str) -> str:
    return f"{cnt_prev} + CASE WHEN {x} IS NOT NULL THEN 1 ELSE 0 END"


def _sum(x: str, sum_prev: str) -> str:
    return f"{sum_prev} + coalesce({x}, 0.0)"


def _recursive_sql(base: str, inputs: list[str], states: dict[str, tuple[str, str, int, float]],
                   derived: dict[str, str]) -> str:
    """Recursive CTE ``rec`` over ``b`` (one row per ticker and ``rn``): each state
    ``name -> (input expression, n, alpha)`` is a seeded smoothing of an input that
    may refer to the step's ``derived`` expressions."""
    def expand(expr: str) -> str:
        for _ in range(4):
            for k, v in derived.items():
                expr = expr.replace("{" + k + "}", f"({v})")
        return expr
    cols, anchor = [], []
    for name, (x, _, n, alpha) in states.items():
        xx = expand(x)
        cols.append(f"{_seeded(xx, f'r.{name}', f'r.{name}_c', f'r.{name}_s', n, alpha)} AS {name}")
        cols.append(f"{_cnt(xx, f'r.{name}_c')} AS {name}_c")
        cols.append(f"{_sum(xx, f'r.{name}_s')} AS {name}_s")
        anchor += [f"NULL::DOUBLE AS {name}", f"0 AS {name}_c", f"0.0::DOUBLE AS {name}_s"]
    return f"""
{base},
rec AS (
  SELECT DISTINCT ticker, 0 AS rn, {', '.join(anchor)} FROM b
  UNION ALL
  SELECT b.ticker, b.rn, {', '.join(cols)}
  FROM rec r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1)
"""


def _prev_state(name: str) -> str:
    return f"r.{name}"


_EMA_BASE = f"""
n AS ({NORMALIZED_SQL}),
b AS (SELECT ticker, date, close, volume, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM n)
"""
_E = {
    "e20": ("b.close", "", 20, 2 / 21), "e12": ("b.close", "", 12, 2 / 13), "e26": ("b.close", "", 26, 2 / 27),
    "sig": ("{macd}", "", 9, 2 / 10), "v12": ("b.volume", "", 12, 2 / 13), "v26": ("b.volume", "", 26, 2 / 27),
    "psig": ("{pvo}", "", 9, 2 / 10),
}
_E_DERIVED = {
    "e12n": _seeded("b.close", "r.e12", "r.e12_c", "r.e12_s", 12, 2 / 13),
    "e26n": _seeded("b.close", "r.e26", "r.e26_c", "r.e26_s", 26, 2 / 27),
    "macd": "{e12n} - {e26n}",
    "v12n": _seeded("b.volume", "r.v12", "r.v12_c", "r.v12_s", 12, 2 / 13),
    "v26n": _seeded("b.volume", "r.v26", "r.v26_c", "r.v26_s", 26, 2 / 27),
    "pvo": "100 * ({v12n} - {v26n}) / nullif({v26n}, 0)",
}

EMA_FEATURES_SQL = f"""
WITH RECURSIVE {_recursive_sql(_EMA_BASE, [], _E, _E_DERIVED)},
o AS (SELECT b.ticker, b.date, b.close, r.e20 AS ema_20, r.e12 - r.e26 AS macd, r.sig AS macd_signal,
             100 * (r.v12 - r.v26) / nullif(r.v26, 0) AS pvo, r.psig AS pvo_signal
      FROM b JOIN rec r USING (ticker, rn)),
h AS (SELECT *, macd - macd_signal AS macd_hist FROM o)
SELECT ticker, date, ema_20, (close - ema_20) / (ema_20 + 1e-9) AS close_to_ema_20, macd, macd_signal, macd_hist,
       CAST(CASE WHEN macd > macd_signal THEN 1 ELSE -1 END AS INTEGER) AS macd_state,
       CAST(coalesce(macd_hist > lag(macd_hist) OVER (PARTITION BY ticker ORDER BY date), false) AS INTEGER)
         AS macd_hist_rising,
       pvo, pvo_signal
FROM h
"""

_W_BASE = f"""
n AS ({NORMALIZED_SQL}),
a AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             lag(close) OVER (PARTITION BY ticker ORDER BY date) AS pc,
             high - lag(high) OVER (PARTITION BY ticker ORDER BY date) AS up,
             lag(low) OVER (PARTITION BY ticker ORDER BY date) - low AS dn FROM n),
b AS (SELECT ticker, date, rn,
             CASE WHEN close - pc IS NULL THEN NULL ELSE greatest(close - pc, 0.0) END AS gain,
             CASE WHEN close - pc IS NULL THEN NULL ELSE greatest(pc - close, 0.0) END AS loss,
             CASE WHEN rn = 1 THEN high - low ELSE greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr,
             CASE WHEN up > dn AND up > 0 THEN up ELSE 0.0 END AS pdm,
             CASE WHEN dn > up AND dn > 0 THEN dn ELSE 0.0 END AS ndm
      FROM a)
"""
_W = {
    "g": ("b.gain", "", 14, 1 / 14), "lo": ("b.loss", "", 14, 1 / 14), "atr": ("b.tr", "", 14, 1 / 14),
    "p": ("b.pdm", "", 14, 1 / 14), "q": ("b.ndm", "", 14, 1 / 14), "adx": ("{dx}", "", 14, 1 / 14),
}
_W_DERIVED = {
    "atrn": _seeded("b.tr", "r.atr", "r.atr_c", "r.atr_s", 14, 1 / 14),
    "pn": _seeded("b.pdm", "r.p", "r.p_c", "r.p_s", 14, 1 / 14),
    "qn": _seeded("b.ndm", "r.q", "r.q_c", "r.q_s", 14, 1 / 14),
    "pdi": "100 * {pn} / nullif({atrn}, 0)",
    "mdi": "100 * {qn} / nullif({atrn}, 0)",
    "dx": "100 * abs({pdi} - {mdi}) / nullif({pdi} + {mdi}, 0)",
}

RSI_ATR_ADX_SQL = f"""
WITH RECURSIVE {_recursive_sql(_W_BASE, [], _W, _W_DERIVED)}
SELECT b.ticker, b.date, 100 * r.g / nullif(r.g + r.lo, 0) AS rsi_14, r.atr AS atr_14,
       100 * r.p / nullif(r.atr, 0) AS plus_di_14, 100 * r.q / nullif(r.atr, 0) AS minus_di_14, r.adx AS adx_14
FROM b JOIN rec r USING (ticker, rn)
"""

KAMA_FEATURE_SQL = f"""
WITH RECURSIVE n AS ({NORMALIZED_SQL}),
v AS (SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
             abs(close - lag(close, 30) OVER (PARTITION BY ticker ORDER BY date)) AS mv,
             abs(close - lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS st
      FROM n WHERE close IS NOT NULL),
b AS (SELECT *, CASE WHEN rn > 30 THEN pow(coalesce(mv / nullif(sum(st) OVER (PARTITION BY ticker ORDER BY date
                     ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), 0), 0.0) * (2.0 / 3 - 2.0 / 31) + 2.0 / 31, 2) END AS sc
      FROM v),
rec AS (
  SELECT ticker, rn, close AS kama FROM b WHERE rn = 30
  UNION ALL
  SELECT b.ticker, b.rn, r.kama + b.sc * (b.close - r.kama) FROM rec r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1),
k AS (SELECT b.ticker, b.date, rec.kama FROM b JOIN rec USING (ticker, rn))
SELECT n.ticker, n.date, k.kama AS kama_30, (n.close - k.kama) / (k.kama + 1e-9) AS close_to_kama_30
FROM n LEFT JOIN k USING (ticker, date)
"""

CUSUM_EVENT_RATE_SQL = f"""
WITH e AS ({CUSUM_EVENTS_SQL}), c AS (SELECT cusum_event, count(*) AS n FROM e GROUP BY cusum_event)
SELECT cusum_event, n, sum(CASE WHEN cusum_event <> 0 THEN n ELSE 0 END) OVER () / sum(n) OVER () AS event_share FROM c
"""
