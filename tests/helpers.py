"""Comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["usage_events", "event_requests", "resource_catalog", "resource_requests", "user_registry",
          "user_requests", "category_feed"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in rec) for rec in pdf[columns].itertuples(index=False, name=None)),
                  key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """The Spark result and the expected rows are equal as multisets (floats to 9 digits)."""
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected rows lack {missing}"
    got = normalized_rows(spark_df.toPandas(), columns)
    want = normalized_rows(expected, columns)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; only in result {only_got}; "
                             f"only expected {only_want}")
