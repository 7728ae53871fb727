"""Bag comparison of a Spark result with a reference result."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return out


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_bag(actual: list[tuple], expected: list[tuple], float_tol: float = 1e-6) -> None:
    """Equal as multisets; floats equal within ``float_tol``."""
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, (float, int)) and ve is not None:
                assert abs(va - ve) <= float_tol * max(1.0, abs(ve)), (ra, re)
            else:
                assert va == ve, (ra, re)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_matches_sql(df: DataFrame, con, sql: str) -> None:
    """The Spark result equals the reference SQL's result as a bag, same columns."""
    columns, expected = rows_of_sql(con, sql)
    assert columns == df.columns, (columns, df.columns)
    assert_same_bag(rows_of_spark(df), expected)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
