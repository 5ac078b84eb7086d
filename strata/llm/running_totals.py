"""Running totals over a whole sorted table without sending it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.llm.storage import stored


def with_running_total(frame: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before this one in ``order``, which should have no ties.

    Rows are range-partitioned and written with their partition's number; the
    only thing summed in one task is a row per partition.
    """
    ranged = stored(frame.repartitionByRange(*order).withColumns({"__part": F.spark_partition_id(), "__value": value}))
    parts = ranged.groupBy("__part").agg(F.sum("__value").alias("__sum"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("__part").alias("__p"), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn(name, F.coalesce(F.sum("__value").over(inside), F.lit(0)))
            .join(F.broadcast(parts), F.col("__part") == F.col("__p"))
            .withColumn(name, F.col(name) + F.col("__before")).drop("__part", "__p", "__value", "__before"))
