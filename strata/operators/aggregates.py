"""Grouping operators used by checks and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str = "row_count",
             having: Column | None = None) -> DataFrame:
    """``GROUP BY keys`` with a row count; NULL is a group of its own.
    Partial aggregation runs before the shuffle, so hot keys stay cheap."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out if having is None else out.where(having)


def distinct_rows(df: DataFrame, exprs: Sequence[Column | str]) -> DataFrame:
    """Distinct values of columns or expressions."""
    return df.select(*exprs).distinct()


#: About how many rows a task counts at once where most of them differ.
ROWS_IN_TASK = 1_000_000


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows present more than once (all columns equal, NULL equal to NULL),
    each once, with its number of copies.

    As most rows differ, counting keeps nearly all of them in memory.  So they are
    first dealt out to tasks of ``ROWS_IN_TASK`` rows, copies of a row to several.
    """
    tasks = df.count() // ROWS_IN_TASK + 1
    dealt = df.withColumn("_deal", F.monotonically_increasing_id() % 8).repartition(tasks, *df.columns, "_deal")
    return count_by(dealt, df.columns, name, having=F.col(name) > 1)
