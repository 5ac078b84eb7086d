"""The warehouse's data-quality checks and profiles, and the two suites.

Inputs are raw tables and the outputs of the silver and gold plans, passed
in as DataFrames.  Each check returns its violating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import (
    map_codes,
    match_key,
    normalize_country,
    remove_separator,
    repair_price,
    repair_sales,
    strip_prefix,
    whole_number,
)
from strata.operators import quality as q
from strata.plans.silver import DEFAULT_AS_OF

EARLIEST_BIRTHDATE = dt.date(1925, 1, 1)
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price"]


def check_customer_id_keys(customers: DataFrame) -> DataFrame:
    """Cleansed customer ids that are NULL or repeated (e.g. raw ids differing
    only by leading zeros)."""
    return q.check_primary_key(customers, "cst_id")


def check_product_id_keys(products: DataFrame) -> DataFrame:
    """Cleansed product version ids that are NULL or repeated."""
    return q.check_primary_key(products, "prd_id")


def check_text_whitespace(raw_products: DataFrame, products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Product names and category texts with leading or trailing spaces."""
    long = (q.unpivot_text(raw_products, "crm_prd_info", ["prd_nm"])
            .unionByName(q.unpivot_text(products, "silver.crm_prd_info", ["prd_nm"]))
            .unionByName(q.unpivot_text(raw_categories, "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"])))
    return q.check_whitespace(long)


def check_product_cost(products: DataFrame) -> DataFrame:
    """Product versions with a negative or missing cost."""
    return q.check_non_negative(products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def check_product_date_order(products: DataFrame) -> DataFrame:
    """Product versions ending before they start (versions tied on start date)."""
    return (q.check_date_order(products, "prd_start_dt", ["prd_end_dt"])
            .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Order lines ordered after they shipped or fell due."""
    return (q.check_date_order(sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])
            .select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"))


def check_sales_unknown_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product key matches no product version, current or not."""
    parent = products.select(match_key("prd_key").alias("_k"))
    return (q.check_foreign_key(sales, parent, match_key(sales["sls_prd_key"]), parent["_k"])
            .select("sls_ord_num", "sls_prd_key", "sls_cust_id"))


def check_sales_unknown_customer(raw_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw order lines whose numeric customer id matches no cleansed customer."""
    child = raw_sales.select("sls_ord_num", "sls_cust_id", whole_number("sls_cust_id").alias("_k"))
    parent = customers.select(F.col("cst_id").alias("_p"))
    return q.check_foreign_key(child, parent, child["_k"], parent["_p"]).select("sls_ord_num", "sls_cust_id")


def check_erp_customer_orphans(raw_erp_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """ERP demographic rows whose key without ``NAS`` matches no CRM customer key."""
    child = raw_erp_customers.select("cid", strip_prefix("cid", "NAS").alias("customer_key_text"))
    parent = customers.select(match_key("cst_key").alias("_p"))
    return q.check_foreign_key(child, parent, match_key(child["customer_key_text"]), parent["_p"])


def check_location_orphans(raw_locations: DataFrame, customers: DataFrame) -> DataFrame:
    """Location rows whose key without dashes matches no CRM customer key."""
    child = raw_locations.select("cid", remove_separator("cid", "-").alias("customer_key_text"), "cntry")
    parent = customers.select(match_key("cst_key").alias("_p"))
    return q.check_foreign_key(child, parent, match_key(child["customer_key_text"]), parent["_p"])


def check_unused_categories(raw_categories: DataFrame, products: DataFrame) -> DataFrame:
    """Category rows that no product version uses."""
    users = products.select(match_key("cat_id").alias("_u"))
    return q.check_unused_lookup(raw_categories, users, match_key(raw_categories["id"]), users["_u"])


def check_compact_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw order, ship and due date texts out of shape or out of range."""
    return q.check_compact_dates(raw_sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"])


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) that break sales = quantity x price,
    restated as the repair rules would, sorted."""
    s, qty, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    broken = ((s.cast("long") != qty.cast("long") * p.cast("long"))
              | s.isNull() | qty.isNull() | p.isNull() | (s <= 0) | (qty <= 0) | (p <= 0))
    restated = sales.where(broken).select(
        repair_sales(s, qty, p, s.isNull()).alias("sls_sales"),
        qty.alias("sls_quantity"),
        repair_price(s, qty, p, p.isNull()).alias("sls_price"),
    )
    return restated.distinct().orderBy(
        F.col("sls_sales").asc_nulls_first(), F.col("sls_quantity").asc_nulls_first(),
        F.col("sls_price").asc_nulls_first())


def check_birthdate_range(erp_customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Birthdates before 1925-01-01 or after the as-of date (shown as NULL)."""
    return q.check_date_range(erp_customers, "bdate", EARLIEST_BIRTHDATE, as_of).select("cid", "bdate")


def profile_code_domains(customers: DataFrame, products: DataFrame, erp_customers: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Distinct decoded and descriptive values with their row counts."""
    long = (q.unpivot_text(customers, "crm_cust_info", ["cst_gndr", "cst_marital_status"])
            .unionByName(q.unpivot_text(products, "crm_prd_info", ["prd_line"]))
            .unionByName(q.unpivot_text(erp_customers, "erp_cust_az12", ["gen"]))
            .unionByName(q.unpivot_text(categories, "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"])))
    return q.profile_domain(long)


def profile_gender_mapping(raw_erp_customers: DataFrame) -> DataFrame:
    """Each raw ERP gender text and its decoding."""
    return q.profile_mapping(raw_erp_customers, "gen", lambda c: map_codes(c, schemas.ERP_GENDER_CODES),
                             "gen_raw", "gen")


def profile_country_mapping(raw_locations: DataFrame) -> DataFrame:
    """Each raw country text and its normalisation, sorted by the raw text."""
    out = q.profile_mapping(raw_locations, "cntry", lambda c: normalize_country(c, schemas.COUNTRY_SYNONYMS),
                            "old_cntry", "cntry")
    return out.orderBy(F.col("old_cntry").asc_nulls_first())


def check_surrogate_key_uniqueness(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Surrogate keys held by more than one dimension row (empty by construction)."""
    def one(df, dim, key):
        return q.check_unique_key(df, key).select(
            F.lit(dim).alias("dimension"), F.col(key).alias("surrogate_key"), "duplicate_count")
    return one(dim_customers, "dim_customers", "customer_key").unionByName(
        one(dim_products, "dim_products", "product_key"))


def check_gold_natural_keys(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural keys that are NULL or repeated in a dimension, exposing join fan-out."""
    c = q.check_primary_key(dim_customers.select(F.col("customer_id").cast("string").alias("key_value")),
                            "key_value").select(F.lit("dim_customers").alias("dimension"), "key_value", "row_count")
    p = q.check_primary_key(dim_products.select(F.col("product_number").alias("key_value")),
                            "key_value").select(F.lit("dim_products").alias("dimension"), "key_value", "row_count")
    return c.unionByName(p)


def check_star_integrity(star: DataFrame) -> DataFrame:
    """Fact rows that reach no customer or no product (NULL keys included)."""
    return q.check_star_integrity(star, {"customer": "customer_id", "product": "product_number"}, FACT_COLUMNS)


def summarize(results: dict[str, DataFrame]) -> DataFrame:
    """One row per check: ``check_name``, ``violations`` (its row count) and
    ``passed``.  The per-check counts are unioned into one plan."""
    counted = None
    for name, df in results.items():
        one = df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")
        counted = one if counted is None else counted.unionByName(one)
    return counted.withColumn("passed", F.col("violations") == 0)


def silver_layer_checks(raw: dict[str, DataFrame], cleansed: dict[str, DataFrame],
                        as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The raw and cleansed-layer checks, by name, over the given tables."""
    c, p, s = cleansed["crm_cust_info"], cleansed["crm_prd_info"], cleansed["crm_sales_details"]
    return {
        "check_customer_id_keys": check_customer_id_keys(c),
        "check_product_id_keys": check_product_id_keys(p),
        "check_text_whitespace": check_text_whitespace(raw["crm_prd_info"], p, raw["erp_px_cat_g1v2"]),
        "check_product_cost": check_product_cost(p),
        "check_product_date_order": check_product_date_order(p),
        "check_sales_date_order": check_sales_date_order(s),
        "check_sales_unknown_product": check_sales_unknown_product(s, p),
        "check_sales_unknown_customer": check_sales_unknown_customer(raw["crm_sales_details"], c),
        "check_erp_customer_orphans": check_erp_customer_orphans(raw["erp_cust_az12"], c),
        "check_location_orphans": check_location_orphans(raw["erp_loc_a101"], c),
        "check_unused_categories": check_unused_categories(raw["erp_px_cat_g1v2"], p),
        "check_compact_dates": check_compact_dates(raw["crm_sales_details"]),
        "check_sales_consistency": check_sales_consistency(s),
        "check_birthdate_range": check_birthdate_range(cleansed["erp_cust_az12"], as_of),
    }


def gold_layer_checks(dim_customers: DataFrame, dim_products: DataFrame, star: DataFrame) -> dict[str, DataFrame]:
    """The star-schema checks, by name."""
    return {
        "check_surrogate_key_uniqueness": check_surrogate_key_uniqueness(dim_customers, dim_products),
        "check_gold_natural_keys": check_gold_natural_keys(dim_customers, dim_products),
        "check_star_integrity": check_star_integrity(star),
    }


def run_suite(wh, results: dict[str, DataFrame], suite: str) -> DataFrame:
    """Store each check's violating rows as an audit table, then store and
    return the per-check summary, counted from the stored rows.

    A check that raises an error does not stop the others: it has not passed,
    its violations are NULL, and its error is stored in ``<suite>__errors``.
    """
    kept, errors = {}, []
    for name, df in results.items():
        try:
            kept[name] = wh.write_result(df, "audit", f"{suite}__{name}")
        except PySparkException as error:
            errors.append((name, None, False, str(error)))
    failed = wh.write_result(wh.spark.createDataFrame(
        errors, "check_name string, violations bigint, passed boolean, error string"), "audit", f"{suite}__errors").drop("error")
    return wh.write_result(summarize(kept).union(failed) if kept else failed, "audit", suite)


def check_order_line_agreement(sales: DataFrame) -> DataFrame:
    """Orders whose lines disagree on the customer or on any of the three dates.

    All lines of an order should share them.  A column disagrees when its
    non-NULL values differ or when some lines have it and others do not.
    Only min, max and counts are needed, so every aggregate combines
    partially before the shuffle.
    """
    def differs(c: str):
        return ((F.min(c) < F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))).alias(
            f"{c}_differs")

    per_order = sales.where(F.col("sls_ord_num").isNotNull()).groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("line_count"),
        differs("sls_cust_id"), differs("sls_order_dt"), differs("sls_ship_dt"), differs("sls_due_dt"))
    flags = ["sls_cust_id_differs", "sls_order_dt_differs", "sls_ship_dt_differs", "sls_due_dt_differs"]
    cond = None
    for f in flags:
        cond = F.col(f) if cond is None else cond | F.col(f)
    return per_order.where(cond)
