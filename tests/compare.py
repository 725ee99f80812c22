"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "daily_history", "split_events", "key_rates", "deny_lists", "instruments", "quotes",
    "news_payloads", "article_pages", "news_store", "trade_signals", "strategy_report_rows",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, digits: int) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype(float)
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype(float).round(digits)
        out[c] = s
    return out


def assert_same(spark_df, sql: str, root: str, digits: int = 6, rel: float = 1e-6) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` as multisets, numbers to a tolerance."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, root)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    a = _normalise(left, digits)
    b = _normalise(right, digits)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])] or list(a.columns)
    a = a.sort_values(keys + [c for c in a.columns if c not in keys], na_position="last").reset_index(drop=True)
    b = b.sort_values(keys + [c for c in b.columns if c not in keys], na_position="last").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rel, atol=10 ** (-digits + 1)) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, first {a.iloc[bad[0]].to_dict()} vs {b.iloc[bad[0]].to_dict()}"
        else:
            xs = x.where(x.notna(), None).astype(object).tolist()
            ys = y.where(y.notna(), None).astype(object).tolist()
            xs = [None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v) for v in xs]
            ys = [None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v) for v in ys]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {a.iloc[bad[0]].to_dict()} vs {b.iloc[bad[0]].to_dict()}"
    return len(left)
