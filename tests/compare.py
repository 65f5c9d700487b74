"""Helpers to compare a Spark job with its SQL form evaluated by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "instruments",
    "bar_fetches",
    "bars_landed",
    "csv_files",
    "csv_lines",
    "model_scores",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(rows_of(got, cols), key=_sort_key)
    b = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
