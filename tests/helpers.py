"""Comparison of Spark results with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in sorted(Path(source_dir).glob("*.parquet")):
        files = path / "*.parquet" if path.is_dir() else path
        con.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, source_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got), normalized(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)}, reference {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark     {x}\n reference {y}"
