"""Star-schema behaviour on small made-up cleansed tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from strata import schemas
from strata.operators import anti_join
from strata.operators import quality as q
from strata.plans import checks, gold, silver


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, schemas.bronze_schema(table))


def test_product_number_under_two_prefixes_doubles_its_sales(spark):
    products = silver.silver_products(_raw(spark, "crm_prd_info", [
        ("1", "AA-AA-X1", "first", "10", "M", "2011-07-01", None),
        ("2", "BB-BB-X1", "second", "20", "R", "2012-07-01", None),
        ("3", "AA-AA-Y2", "other", "5", "T", "2011-07-01", None),
    ]))
    categories = silver.silver_erp_categories(_raw(spark, "erp_px_cat_g1v2", [
        ("AA_AA", "Cat A", "Sub A", "Yes"), ("BB_BB", "Cat B", "Sub B", "No")]))
    customers = silver.silver_customers(_raw(spark, "crm_cust_info", [
        ("7", "CU7", "Ann", "Lee", "S", "F", "2010-01-01")]))
    erp = silver.silver_erp_customers(_raw(spark, "erp_cust_az12", [("NASCU7", "1980-01-01", "F")]))
    loc = silver.silver_erp_locations(_raw(spark, "erp_loc_a101", [("CU-7", "Germany")]))
    sales = silver.silver_sales(_raw(spark, "crm_sales_details", [
        ("SO1", "x1", "7", "20130101", "20130108", "20130113", "10", "1", "10"),
        ("SO2", "Y2 ", "7", "20130101", "20130108", "20130113", "5", "1", "5"),
        ("SO3", "Z9", "8", "20130101", "20130108", "20130113", "5", "1", "5"),
    ]))
    dp = gold.dim_products(products, categories)
    dc = gold.dim_customers(customers, erp, loc)
    assert sorted((r.product_key, r.product_number) for r in dp.collect()) == [(1, "X1"), (2, "Y2"), (3, "X1")]
    dim_c = dc.collect()
    assert [(r.customer_key, r.country, r.gender, str(r.birthdate)) for r in dim_c] == [(1, "DE", "Female", "1980-01-01")]
    fact = gold.fact_sales(sales, dp, dc).collect()
    assert sorted((r.order_number, r.product_key, r.customer_key) for r in fact) == [
        ("SO1", 1, 1), ("SO1", 3, 1), ("SO2", 2, 1), ("SO3", None, None)]
    star = gold.sales_star_flat(sales, dp, dc)
    assert [r.order_number for r in checks.check_star_integrity(star).collect()] == ["SO3"]
    natural = {(r.dimension, r.key_value): r.row_count for r in checks.check_gold_natural_keys(dc, dp).collect()}
    assert natural == {("dim_products", "X1"): 2}
    assert q.check_unique_key(dp, "product_key").count() == 0


def test_hot_keys_are_split(spark):
    """One customer and one product hold half of all lines, and many lines have no key."""
    sales = spark.range(40000).selectExpr(
        "concat('SO', id) sls_ord_num",
        "CASE WHEN id % 2 = 0 THEN 'x1 ' WHEN id % 5 > 0 THEN concat('P', id % 300) END sls_prd_key",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN CAST(id % 900 AS INT) END sls_cust_id",
        "DATE'2013-01-01' sls_order_dt", "DATE'2013-01-08' sls_ship_dt", "DATE'2013-01-13' sls_due_dt",
        "1 sls_sales", "1 sls_quantity", "1 sls_price", "repeat(uuid(), 3) filler").checkpoint()
    products = spark.sql("SELECT id + 1 product_key, concat('X', id) product_number, 'n' product_name, 'c' category, "
                         "'s' subcategory, 'l' product_line, 3 cost FROM range(50)")
    customers = spark.sql("SELECT id + 1 customer_key, CAST(id AS INT) customer_id, concat('C', id) customer_number, "
                          "'DE' country, 'n/a' gender, DATE'1980-01-01' birthdate FROM range(800)")
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        star = gold.sales_star_flat(sales, products, customers)
        rows = star.collect()
        plan = star._jdf.queryExecution().executedPlan().toString()
        orphans = anti_join(sales, customers, sales["sls_cust_id"], customers["customer_id"]).count()
    finally:
        for key in small:
            spark.conf.unset(key)
    assert plan.count("skew=true") >= 2
    assert len(rows) == 40000
    assert sum(r.product_key is not None for r in rows) == 20000
    known = sum(i % 2 == 0 or (i % 5 > 0 and i % 900 < 800) for i in range(40000))
    assert sum(r.customer_key is not None for r in rows) == known
    assert orphans == sum(i % 2 == 1 and i % 5 > 0 and i % 900 >= 800 for i in range(40000))


def test_reports_without_keys_skip_the_numbering(spark):
    customers = silver.silver_customers(_raw(spark, "crm_cust_info", [("7", "CU7", "Ann", "Lee", "S", "F", "2010-01-01")]))
    erp = silver.silver_erp_customers(_raw(spark, "erp_cust_az12", [("CU7", "1980-01-01", "F")]))
    loc = silver.silver_erp_locations(_raw(spark, "erp_loc_a101", [("CU7", "Germany")]))
    dim = gold.dim_customers(customers, erp, loc)
    assert "bucket" in dim._jdf.queryExecution().optimizedPlan().toString()
    assert "bucket" not in dim.select("customer_id", "country")._jdf.queryExecution().optimizedPlan().toString()


def test_product_keys_equal_one_global_numbering(spark):
    """Missing dates, missing numbers and repeated rows are numbered too, without gaps."""
    rnd = random.Random(3)
    rows = [(i % 40, "c", rnd.choice(["AB-0001", "AB-0002", "AC-0001", "", None]), "n", 1, "l",
             rnd.choice([None, dt.date(1, 1, 1), dt.date(2013, 7, 1), dt.date(2014, 7, 1)]), None) for i in range(500)]
    products = spark.createDataFrame(rows, "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, "
                                           "prd_line string, prd_start_dt date, prd_end_dt date")
    categories = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    got = sorted((r.product_key, r.start_date, r.product_number, r.product_id) for r in gold.dim_products(products, categories).collect())
    want = sorted(((r[6], r[2], r[0]) for r in rows), key=lambda r: [(v is not None, v) for v in r])
    assert got == [(i, *r) for i, r in enumerate(want, 1)]


def test_products_that_start_alike_are_numbered_by_several_tasks(spark):
    """One start date and one long common beginning of all product numbers, and still no task takes them all."""
    many = 120_000
    products = spark.range(many).selectExpr(
        "CAST(id AS INT) prd_id", "'c' cat_id", "concat('COMMON-BEGINNING-', lpad(id * 7919 % 120000, 6, '0')) prd_key", "'n' prd_nm", "1 prd_cost",
        "'l' prd_line", "DATE'2013-07-01' prd_start_dt", "CAST(NULL AS DATE) prd_end_dt")
    categories = spark.createDataFrame([], "id string, cat string, subcat string, maintenance string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = gold.dim_products(products, categories).selectExpr("product_key", "CAST(right(product_number, 6) AS INT) place", "spark_partition_id() task")
        tasks = found.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.expr("product_key <> place + 1")).alias("wrong")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["rows"] for r in tasks) == many and not any(r["wrong"] for r in tasks)
    assert len(tasks) > 2 and max(r["rows"] for r in tasks) < 0.7 * many
