"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from ticketlens import schemas


def duck_rows(base: str, sql: str, tables=None):
    con = duckdb.connect()
    for name in tables or schemas.ALL_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def normalised(rows, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(df, base: str, sql: str, digits: int = 9):
    """Spark DataFrame rows equal the DuckDB rows as multisets (doubles to ``digits`` places)."""
    cols, expected = duck_rows(base, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a, b = normalised(got, digits), normalised(expected, digits)
    if a != b:
        missing = list((b - a).elements())[:5]
        extra = list((a - b).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={sum(a.values())} duckdb={sum(b.values())}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}")
