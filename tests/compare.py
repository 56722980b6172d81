"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    import pandas as pd

    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_result, duck_result, digits: int = 6) -> None:
    a, b = normalize(spark_result, digits), normalize(duck_result, digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}\nonly spark: {only_a}\nonly duckdb: {only_b}")
