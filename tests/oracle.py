"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(Path(base).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(base)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, normalized(rel.fetchall())


def assert_same(df, base: str, sql: str, columns: list[str] | None = None):
    cols, expected = duck_rows(base, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if columns is not None:
        assert df.columns == columns
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"first difference:\n spark {a}\n duck  {b}"
