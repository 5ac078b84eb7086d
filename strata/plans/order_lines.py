"""Order lines beside their deliveries, their products' history and their other layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import match_key, parse_iso_date, whole_number
from strata.plans import silver


def late_order_lines(sales: DataFrame, loads: DataFrame, min_days: int = 30, max_days: int = 1000) -> DataFrame:
    """Order lines dated ``min_days`` to ``max_days`` before the typical line of their load.

    An order arrived in the earliest load that lists it; the typical date of a
    load is the median order date of its lines.  Older dates than ``max_days``
    are typing errors.  The median comes from line counts per date, so a load of
    any size is summed over calendar days only.
    """
    first_loads = (loads.select(match_key("sls_ord_num").alias("order_match"), parse_iso_date("load_dt").alias("load_date"))
                   .where("order_match IS NOT NULL AND load_date IS NOT NULL")
                   .groupBy("order_match").agg(F.min("load_date").alias("load_date")))
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", match_key("sls_ord_num").alias("order_match"))
    arrived = lines.where("sls_order_dt IS NOT NULL").join(first_loads, "order_match").drop("order_match")
    per_day = arrived.groupBy("load_date", "sls_order_dt").agg(F.count(F.lit(1)).alias("n"))
    load = Window.partitionBy("load_date")
    typical = (per_day.withColumn("so_far", F.sum("n").over(load.orderBy("sls_order_dt")))
               .withColumn("total", F.sum("n").over(load))
               .where(2 * F.col("so_far") >= F.col("total"))
               .groupBy("load_date").agg(F.min("sls_order_dt").alias("typical_date")))
    late = arrived.join(typical, "load_date").withColumn("days_late", F.datediff("typical_date", "sls_order_dt"))
    return late.where(F.col("days_late").between(min_days, max_days)).select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "load_date", "typical_date", "days_late")


def sales_at_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the cost of the product version valid on its order date.

    Of several valid versions the latest start wins, then the highest id and
    cost.  The version is looked up once per product and day, so lines are never
    multiplied and a product with very many lines costs one lookup a day.
    """
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales",
                         match_key("sls_prd_key").alias("product"))
    days = lines.where("product IS NOT NULL AND sls_order_dt IS NOT NULL").select("product", "sls_order_dt").distinct()
    versions = products.select(match_key("prd_key").alias("version_of"), "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost")
    valid = (F.col("product") == F.col("version_of")) & (F.col("sls_order_dt") >= F.col("prd_start_dt")) & (
        F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt")))
    chosen = days.join(versions, valid).groupBy("product", "sls_order_dt").agg(
        F.max(F.struct("prd_start_dt", "prd_id", "prd_cost")).alias("version"))
    return lines.join(chosen, ["product", "sls_order_dt"], "left").select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", "sls_sales", "version.prd_id",
        F.col("version.prd_start_dt").alias("version_start"), F.col("version.prd_cost").alias("unit_cost"),
        (F.col("sls_sales").cast("long") - F.col("sls_quantity").cast("long") * F.col("version.prd_cost")).alias("margin"))


def reconcile_sales_layers(raw_sales: DataFrame, star: DataFrame) -> DataFrame:
    """Lines and revenue per order month in the raw, cleansed and reporting layers.

    ``repaired_lines`` had their sales amount restated, ``extra_lines`` come from
    repeated dimension rows, ``unlinked_lines`` reach no customer or no product.
    Lines without a usable order date form the NULL month.
    """
    number = whole_number("sls_sales")
    cleansed = raw_sales.select(number.alias("raw_amount"), *silver.sales_columns())
    before = cleansed.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("raw_lines"), F.sum("raw_amount").alias("raw_sales"), F.sum("sls_sales").alias("cleansed_sales"),
        F.count_if(~F.col("sls_sales").eqNullSafe(F.col("raw_amount"))).alias("repaired_lines"))
    after = star.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reported_lines"), F.sum("sales_amount").alias("reported_sales"),
        F.count_if(F.col("customer_id").isNull() | F.col("product_number").isNull()).alias("unlinked_lines"))
    months = before.unionByName(after, allowMissingColumns=True).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("raw_lines", "raw_sales", "cleansed_sales", "repaired_lines", "reported_lines",
                                      "reported_sales", "unlinked_lines")])
    return months.select("month", "raw_lines", "raw_sales", "cleansed_sales", "repaired_lines", "reported_lines", "reported_sales",
                         (F.col("reported_lines") - F.col("raw_lines")).alias("extra_lines"), "unlinked_lines")
