"""Cheap estimates over the star: distinct counts, quantiles and heavy hitters.

All three are single aggregation passes whose partial state per task is small
and mergeable (a HyperLogLog++ sketch, a Greenwald-Khanna quantile summary,
per-product partial counts), so a hot customer or product costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_customers_by_month(star: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++ with
    relative standard deviation ``rsd``; 0 for a month without customers)."""
    return (star.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("est_customers")))


def approx_sales_quantiles_by_category(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile line revenue per category, each an
    actual value of the group with rank error at most ``n / accuracy``."""
    agg = star.groupBy("category").agg(
        F.count("sales_amount").alias("line_count"),
        F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.where(F.col("line_count") > 0).select(
        "category", "line_count",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


def approx_top_products_by_lines(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on more than ``min_share`` of all sales lines, with their share.

    Lines are counted per product with map-side partial aggregation (one pass
    over the facts; each task ships one count per product it saw).  The line
    total is the sum of those counts, taken as a scalar subquery over the same
    small aggregate, so the shares are exact.
    """
    # One row per product: checkpointed (to the session's checkpoint folder) so the
    # total below reads the stored counts instead of recomputing the facts.
    counts = fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    total = counts.select(F.sum("lines")).scalar()
    share = F.col("lines").cast("double") / total
    return counts.where(F.col("product_key").isNotNull() & (share > min_share)).select(
        "product_key", share.alias("est_share"))
