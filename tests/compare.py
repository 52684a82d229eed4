"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(records, columns):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c]) for c in columns))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql: str, source_dir: str, float_tol: float = 1e-9):
    """Row multisets must be equal; doubles compare with a relative tolerance."""
    expected_df = duck(source_dir).execute(sql).fetch_df()
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected_df.columns), (columns, list(expected_df.columns))
    got = _rows([r.asDict() for r in spark_df.collect()], columns)
    exp = _rows(expected_df.to_dict("records"), columns)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        for name, a, b in zip(columns, g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (name, g, e)
                assert math.isclose(float(a), float(b), rel_tol=float_tol, abs_tol=float_tol), (name, g, e)
            else:
                assert a == b, (name, g, e)
