"""Comparing a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("trips_raw", "routes", "junctions", "landing_lines", "filter_sets", "trip_arrivals")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _flatten_row(row) -> tuple:
    out = []
    for v in row:
        if hasattr(v, "asDict"):
            out.extend(_flatten_row(tuple(v)))
        elif isinstance(v, dict):
            out.extend(_flatten_row(tuple(v.values())))
        else:
            out.append(_norm(v))
    return tuple(out)


def _flat_columns(df):
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            cols.extend(F.col(field.name).getField(sub.name) for sub in field.dataType.fields)
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def spark_rows(df) -> list[tuple]:
    return [_flatten_row(tuple(r)) for r in _flat_columns(df).collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [_flatten_row(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel=1e-9, ordered=False):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = got if ordered else sorted(got, key=_key)
    w = want if ordered else sorted(want, key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel, rel), f"row {i} col {j}: {x!r} != {y!r}\n got  {a}\n want {b}"


def check_against_sql(df, tables_dir: str, sql: str, rel=1e-9, ordered=False):
    con = duck(tables_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, sql), rel=rel, ordered=ordered)
