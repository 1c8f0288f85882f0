"""Compare a Spark job's rows with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("fact_sales", "api_requests", "dashboard_presets")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{round(v, 2):.2f}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> None:
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows from Spark, {len(sql_rows)} from SQL"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = sql_rows if ordered else sorted(sql_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: {len(x)} columns vs {len(y)}"
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i} differs: {x} != {y}"
