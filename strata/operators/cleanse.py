"""Projection and cleansing operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows whose business key has a NULL part."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Cast and order columns as a declared ``"name type, ..."`` schema.

    Column values are expected to be convertible already; the strict rules in
    :mod:`strata.functions` raise on bad input before this point.
    """
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    return df.select([F.col(name).cast(typ.strip()).alias(name) for name, typ in fields])
