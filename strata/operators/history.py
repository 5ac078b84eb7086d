"""Record history: latest record per key and version end dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order_by`` (newest first, say).

    ``order_by`` must end in enough tie-breakers to make the choice
    deterministic.  Spark plans ``row_number() = 1`` as a group limit on both
    sides of the shuffle, so each key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def derive_end_dates(
    df: DataFrame,
    keys: Sequence[Column | str],
    start: str,
    order_by: Sequence[Column],
    end: str,
) -> DataFrame:
    """Type-2 validity: each version ends the day before the next version of the
    same key starts; the last version stays open (NULL end)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))
