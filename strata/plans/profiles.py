"""What the columns of raw tables hold, to look at before cleansing rules are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each all-text table: missing, blank, padded and distinct
    values, shortest and longest length, and the most common value (of several, the lowest).

    Equal values are counted first, so a common value never piles up in one task, and
    each table is read once.  Only U+0020 counts as a space.  The lengths are exact
    percentiles: with these Spark keeps one entry per column in memory, where minimum
    and maximum would have it sort all values by column for the most common one.
    """
    spark = next(iter(tables.values())).sparkSession
    place = "table_name string, column_name string"
    # A row without a count for every column, so that empty tables are reported too.
    counted = spark.createDataFrame([(t, c) for t, df in tables.items() for c in df.columns], place).select(
        "*", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    for table, df in tables.items():
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in df.columns])))
        counted = counted.unionByName(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(table)))
    value, n = F.col("value"), F.col("n")
    blank = F.trim(value) == ""
    rows_with = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0).cast("long"))
    lengths = F.percentile(F.char_length("value"), F.array(F.lit(0.0), F.lit(1.0)))
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), "value")))
    return counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), rows_with(value.isNull()).alias("null_count"), rows_with(blank).alias("blank_count"),
        rows_with(~blank & (value.startswith(" ") | value.endswith(" "))).alias("padded_count"), F.count("value").alias("distinct_count"),
        lengths[0].cast("int").alias("min_length"), lengths[1].cast("int").alias("max_length"), top.alias("top"),
    ).select("*", F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0).cast("long")).alias("top_count")).drop("top")
