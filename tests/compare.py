"""Comparison helpers: run reference SQL in DuckDB over the same Parquet
tables and compare results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, Row):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], digits: int = 9) -> None:
    gcols, grows = got
    wcols, wrows = want
    assert [c.lower() for c in gcols] == [c.lower() for c in wcols], (gcols, wcols)
    g = Counter(tuple(_norm(v, digits) for v in r) for r in grows)
    w = Counter(tuple(_norm(v, digits) for v in r) for r in wrows)
    missing, extra = w - g, g - w
    assert not missing and not extra, (
        f"{len(grows)} vs {len(wrows)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )


def sql_constant_name(query: str) -> str:
    return re.sub(r"[^A-Z0-9]", "_", query.upper()) + "_SQL"
