"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("shipments", "shipment_lines", "send_outcomes", "mart_lines", "saved_searches", "file_deliveries")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) - (value.utcoffset() or value.utcoffset())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], (got, columns)
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same(df, con, sql: str) -> None:
    ours = spark_rows(df)
    theirs = duck_rows(con, sql, df.columns)
    a, b = Counter(ours), Counter(theirs)
    missing = list((b - a).elements())[:5]
    extra = list((a - b).elements())[:5]
    assert a == b, f"rows {len(ours)} vs {len(theirs)}; missing {missing}; extra {extra}"


def explain(df) -> str:
    """The formatted physical plan as text (what ``df.explain('formatted')`` prints)."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
