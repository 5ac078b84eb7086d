"""Anti joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def anti_join(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column,
              null_aware: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key.

    By default NULL keys on either side are ignored: child rows with a non-NULL
    key that equals no non-NULL parent key.  This is a ``left_anti`` equi-join,
    so a large parent is shuffled rather than broadcast, and adaptive execution
    splits the child rows of a hot key over several tasks.

    With ``null_aware`` the SQL ``child_key NOT IN (parent keys)`` meaning
    applies: a NULL parent key leaves no row, an empty parent keeps every
    child row (NULL keys included), and otherwise NULL child keys drop out.
    The two facts about the parent are scalar subqueries over one small
    aggregate, so the parent is still joined by a shuffle, never broadcast.
    """
    matched = parent.where(parent_key.isNotNull())
    if not null_aware:
        return child.where(child_key.isNotNull()).join(matched, child_key == parent_key, "left_anti")
    facts = parent.agg(F.count(F.lit(1)).alias("n"), F.count(parent_key).alias("non_null"))
    parent_rows = facts.select("n").scalar()
    parent_nulls = facts.select(F.col("n") - F.col("non_null")).scalar()
    kept = child.where((parent_nulls == 0) & ((parent_rows == 0) | child_key.isNotNull()))
    return kept.join(matched, child_key == parent_key, "left_anti")
