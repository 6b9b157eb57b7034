"""Helpers that run SQL statements of query answers in DuckDB and compare them with Spark results."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("category", "city", "store", "film", "actor", "film_actor", "film_category",
          "inventory", "address", "patron", "rental", "payment")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, 6))
        else:
            out.append(v)
    return tuple(out)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    if ordered:
        assert [_key(r) for r in got] == [_key(r) for r in want]
    else:
        g, w = Counter(map(_key, got)), Counter(map(_key, want))
        missing, extra = w - g, g - w
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
