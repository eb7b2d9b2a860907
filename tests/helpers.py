"""Shared helpers: compare a Spark result with SQL run by DuckDB, and build small tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd

from carehouse.schemas import FEED_COLUMNS


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return v


def _key(t):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in t)


def as_rows(records) -> list[tuple]:
    """Rows as a sorted list of normalised tuples (a multiset in canonical order)."""
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over every Parquet table in ``folder``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return as_rows(con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return as_rows([tuple(r) for r in df.collect()])


def feed_row(values: list, delivery_id: int, line_no: int) -> dict:
    """A raw feed line from its first twelve columns; the act columns are left blank."""
    row = {c: None for c in FEED_COLUMNS}
    for c, v in zip(FEED_COLUMNS[:12], values):
        row[c] = None if v in ("", None) else v
    row["delivery_id"] = delivery_id
    row["line_no"] = line_no
    return row
