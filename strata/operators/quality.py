"""Data-quality checks and profiles.

Each check returns a DataFrame of violations - empty means pass - so checks
compose with ordinary DataFrame code and can be counted, stored or shown.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.aggregates import count_by
from strata.operators.joins import anti_join


def check_primary_key(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Key values that are NULL or held by more than one row, with their count."""
    return count_by(df, [key], name, having=F.col(key).isNull() | (F.col(name) > 1))


def check_unique_key(df: DataFrame, key: str, name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row."""
    return count_by(df, [key], name, having=F.col(name) > 1)


def unpivot_text(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Long form ``(table_name, column_name, value)`` of text columns, from one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def check_whitespace(long: DataFrame) -> DataFrame:
    """Distinct long-form values with leading or trailing spaces, and their count."""
    bad = long.where(F.col("value") != F.trim(F.col("value")))
    return count_by(bad, ["table_name", "column_name", "value"])


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or missing; zero passes."""
    return df.where((F.col(col) < 0) | F.col(col).isNull())


def check_date_order(df: DataFrame, earlier: str, laters: Sequence[str]) -> DataFrame:
    """Rows where ``earlier`` falls after any of ``laters``; NULLs and equal dates pass."""
    cond = None
    for later in laters:
        c = F.coalesce(F.col(earlier) > F.col(later), F.lit(False))
        cond = c if cond is None else cond | c
    return df.where(cond)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column) -> DataFrame:
    """Child rows whose non-NULL key matches no non-NULL parent key (orphans)."""
    return anti_join(child, parent, child_key, parent_key)


def check_unused_lookup(lookup: DataFrame, users: DataFrame, lookup_key: Column, user_key: Column) -> DataFrame:
    """Lookup rows that no user row references."""
    return anti_join(lookup, users, lookup_key, user_key)


def check_compact_dates(df: DataFrame, columns: Sequence[str], lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Raw ``yyyyMMdd`` texts that are not positive, not eight characters long
    (trailing spaces ignored) or outside ``[lo, hi]``.

    The number is the space-trimmed text as a whole number; a comparison with a
    non-number is not a failure, so non-numeric eight-character text and
    impossible dates such as Feb 30 pass.  Returns one row per
    ``(column_name, shown)`` with ``shown`` NULL for a zero value.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in columns])))
    t = F.trim(F.col("raw"))
    n = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))
    fails = (F.coalesce(n <= 0, F.lit(False)) | (F.length(F.rtrim(F.col("raw"))) != 8)
             | F.coalesce(n > hi, F.lit(False)) | F.coalesce(n < lo, F.lit(False)))
    bad = long.where(F.col("raw").isNotNull() & fails).select(
        "column_name", F.when(F.coalesce(n == 0, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.col("raw")).alias("shown"))
    return count_by(bad, ["column_name", "shown"])


def check_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with a date before ``lo`` or after ``hi``; the late ones show NULL."""
    c = F.col(col)
    lo_c, hi_c = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    bad = df.where((c < lo_c) | (c > hi_c))
    return bad.withColumn(col, F.when(c <= hi_c, c))


def profile_domain(long: DataFrame) -> DataFrame:
    """Distinct long-form values with their row counts; NULL is a value."""
    return count_by(long, ["table_name", "column_name", "value"])


def profile_mapping(df: DataFrame, col: str, rule: Callable[[Column], Column], raw_name: str,
                    mapped_name: str) -> DataFrame:
    """Each distinct raw value beside what ``rule`` makes of it, with its count.
    Values are counted first, so the rule runs once per distinct value."""
    counted = count_by(df.select(F.col(col).alias(raw_name)), [raw_name])
    return counted.select(raw_name, rule(F.col(raw_name)).alias(mapped_name), "row_count")


def check_star_integrity(star: DataFrame, dimension_columns: Mapping[str, str], fact_columns: Sequence[str]) -> DataFrame:
    """Fact rows that reach no row of some dimension (NULL keys included):
    ``dimension_columns`` names, per dimension, a column that is never NULL
    on a matched dimension row."""
    cond = None
    for c in dimension_columns.values():
        x = F.col(c).isNull()
        cond = x if cond is None else cond | x
    return star.where(cond).select(*fact_columns)
