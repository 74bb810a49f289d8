"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(norm(x, places) for x in r) for r in rows)


def diff(spark_df, root: str, sql: str, places: int = 6) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duck(root, sql)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return f"columns differ: spark {got_cols} duckdb {cols}"
    got = multiset(spark_df.collect(), places)
    exp = multiset(expected, places)
    if got == exp:
        return None
    extra = list((got - exp).items())[:3]
    missing = list((exp - got).items())[:3]
    return (f"rows spark={sum(got.values())} duckdb={sum(exp.values())}; "
            f"only in spark: {extra}; only in duckdb: {missing}")
