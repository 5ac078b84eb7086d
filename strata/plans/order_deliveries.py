"""Orders as they arrive, delivery by delivery.

The cleansed sales table is partitioned by the day on which an order was last
delivered.  An order that comes again moves to the new day's partition, so a
delivery rewrites its own partition and those it takes orders from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import match_key, parse_iso_date, wall_clock
from strata.plans.silver import sales_columns
from strata.sources.warehouse import Warehouse

TABLE = "crm_sales_details"
DELIVERED_DDL = f"{schemas.silver_table_ddl(TABLE)}, first_load date, last_load date"


def order_loads(loads: DataFrame) -> DataFrame:
    """Which order came on which day: order_match and load_date, each pair once.

    Entries without an order number or a real date don't count.
    """
    return (loads.select(match_key("sls_ord_num").alias("order_match"), parse_iso_date("load_dt").alias("load_date"))
            .where("order_match IS NOT NULL AND load_date IS NOT NULL").distinct())


def delivered_lines(raw_sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Raw order lines with the day of each delivery that brought them."""
    return raw_sales.withColumn("order_match", match_key("sls_ord_num")).join(order_loads(loads), "order_match").drop("order_match")


def store_deliveries(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Keep delivered raw lines by their day, so that a load reads only the deliveries it applies."""
    wh.create_layers()
    columns = schemas.BRONZE_COLUMNS[TABLE]
    ddl = ", ".join([*(f"{c} string" for c in columns), "load_date date"])
    wh.publish(wh.new_partitions(lines.select(*columns, "load_date"), "bronze", f"{TABLE}_delivered", ddl, "load_date"))
    return wh.read("bronze", f"{TABLE}_delivered")


def load_order_deliveries(wh: Warehouse, lines: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Apply one or more deliveries of whole orders to the cleansed sales table and return it.

    ``lines`` holds raw order lines and the day of their delivery, ``load_date``.
    An order's lines from its latest delivery replace all earlier ones; one that
    comes again from the same or an earlier day changes nothing but possibly its
    ``first_load``.  So deliveries can be repeated, and several can be caught up on
    at once.  Lines without an order number are left out, since no later delivery
    could replace them.  Lines that a full load has stored before count as delivered
    on its day.
    """
    wh.create_layers()
    match = match_key("sls_ord_num")
    lines = lines.where("sls_ord_num IS NOT NULL AND load_date IS NOT NULL").withColumn("order_match", match)
    came = lines.groupBy("order_match").agg(F.min("load_date").alias("first_new"), F.max("load_date").alias("last_new"))
    stored = wh.current("silver", TABLE)
    if stored is None:
        stored = wh.spark.createDataFrame([], f"{schemas.SILVER_DDL[TABLE]}, first_load date, last_load date")
    moved_days = set()
    if "last_load" not in stored.columns:
        day = F.coalesce(F.to_date("dwh_create_date"), F.current_date())
        stored = stored.withColumns({"first_load": day, "last_load": day})
        moved_days = {r[0] for r in stored.select("last_load").distinct().collect()}
    known = stored.select(match.alias("order_match"), "first_load", "last_load").join(came, "order_match", "left_semi").distinct()
    news = came.join(known, "order_match", "left")
    renewed = F.coalesce(F.col("last_new") > F.col("last_load"), F.lit(True))
    changed = wh.write_version(news.where(renewed | (F.col("first_new") < F.col("first_load"))).select(
        "order_match", F.least("first_new", "first_load").alias("first"), F.greatest("last_new", "last_load").alias("last"),
        F.col("last_load").alias("stored_under"), renewed.alias("renewed")), "audit", "last_changed_orders")
    days = {day for row in changed.select("last", "stored_under").distinct().collect() for day in row if day} | moved_days
    if days:
        kept = (stored.where(F.col("last_load").isin(days)).join(changed.withColumnRenamed("order_match", "changed"), match == F.col("changed"), "left")
                .where("renewed IS NULL OR NOT renewed").withColumn("first_load", F.coalesce("first", "first_load")).select(stored.columns))
        fresh = lines.join(changed.where("renewed"), "order_match").where(F.col("load_date") == F.col("last")).select(
            *sales_columns(), wall_clock(loaded_at or dt.datetime.now()).alias("dwh_create_date"), F.col("first").alias("first_load"), "last")
        wh.publish(wh.new_partitions(kept.union(fresh), "silver", TABLE, DELIVERED_DDL, "last_load", replaced=days))
    return wh.read("silver", TABLE)


def revenue_restatements(sales: DataFrame, loads: DataFrame, first_day: dt.date = dt.date(2011, 1, 1), last_day: dt.date = dt.date(2015, 12, 31)) -> DataFrame:
    """How each order month's revenue grew with the deliveries that brought its orders.

    An order arrived with the first delivery that lists it.  ``known_sales`` is what
    a report made after the delivery would have shown, and ``known_share`` its part of
    what is known today.  Orders dated outside the given days are typing errors.
    """
    arrived = order_loads(loads).groupBy("order_match").agg(F.min("load_date").alias("load_date"))
    lines = sales.where(F.col("sls_order_dt").between(first_day, last_day)).select(
        F.trunc("sls_order_dt", "month").alias("month"), match_key("sls_ord_num").alias("order_match"), F.col("sls_sales").cast("long").alias("amount"))
    added = lines.join(arrived, "order_match").groupBy("month", "load_date").agg(
        F.count(F.lit(1)).alias("added_lines"), F.coalesce(F.sum("amount"), F.lit(0)).alias("added_sales"))
    month = Window.partitionBy("month")  # at most one row for each delivery
    known = F.sum("added_sales").over(month.orderBy("load_date"))
    return added.select("month", "load_date", "added_lines", "added_sales", known.alias("known_sales"),
                        (known / F.nullif(F.sum("added_sales").over(month), F.lit(0))).alias("known_share"))
