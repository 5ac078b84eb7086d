"""Helpers that compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from strata import schemas


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views."""
    con = duckdb.connect()
    for t in schemas.BRONZE_COLUMNS:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows as a multiset (or as a list if ``ordered``)."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
        return
    g, w = normalise(got), normalise(want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; only in DuckDB: {missing}")
