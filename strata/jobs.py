"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<table>.parquet``.  Each job builds
its plan from them and returns the result DataFrame lazily; the ``silver_*`` jobs
and the check suites write tables, into ``warehouse_dir`` or else under the
session's checkpoint folder, and return them read back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata import schemas
from strata.plans import approx, checks, customer_master as master, gold, models, order_deliveries, order_lines, profiles, reports, silver, warehouse
from strata.llm.storage import stored
from strata.plans.silver import DEFAULT_AS_OF, DEFAULT_LOADED_AT
from strata.operators import repeated_rows
from strata.sources import read_raw_table
from strata.sources.warehouse import Warehouse, session_work_dir


# ---- cleansed (silver) tables ------------------------------------------------

def _cleansed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return silver.cleanse(table, read_raw_table(spark, source_dir, table), DEFAULT_AS_OF, DEFAULT_LOADED_AT)


def _stored(spark: SparkSession, source_dir: str, table: str, warehouse_dir: str | None) -> DataFrame:
    """Cleanse one raw table into its silver table and read that back."""
    return warehouse.store_cleansed(Warehouse.for_session(spark, warehouse_dir), table, _cleansed(spark, source_dir, table))


def silver_customers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, "crm_cust_info", warehouse_dir)


def silver_products(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, "crm_prd_info", warehouse_dir)


def silver_sales(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, "crm_sales_details", warehouse_dir)


def silver_erp_customers(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, "erp_cust_az12", warehouse_dir)


def silver_erp_locations(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, "erp_loc_a101", warehouse_dir)


def silver_erp_categories(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, "erp_px_cat_g1v2", warehouse_dir)


def incremental_sales_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Apply the logged order deliveries to a cleansed sales table: the backlog at once, then the newest.

    Without ``warehouse_dir`` the table starts empty, in a warehouse of its own.
    """
    wh = Warehouse(spark, warehouse_dir or f"{session_work_dir(spark)}/order_deliveries_{uuid.uuid4().hex}")
    lines = order_deliveries.store_deliveries(wh, order_deliveries.delivered_lines(
        read_raw_table(spark, source_dir, "crm_sales_details"), read_raw_table(spark, source_dir, "crm_sales_loads")))
    newest = lines.agg(F.max("load_date")).first()[0]
    for part in (F.col("load_date") < newest, F.col("load_date") == newest):
        order_deliveries.load_order_deliveries(wh, lines.where(part), DEFAULT_LOADED_AT)
    return wh.read("silver", order_deliveries.TABLE).drop("dwh_create_date")


# ---- star schema (gold) -------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_customers(_cleansed(spark, source_dir, "crm_cust_info"), _cleansed(spark, source_dir, "erp_cust_az12"),
                              _cleansed(spark, source_dir, "erp_loc_a101"))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_products(_cleansed(spark, source_dir, "crm_prd_info"), _cleansed(spark, source_dir, "erp_px_cat_g1v2"))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.fact_sales(_cleansed(spark, source_dir, "crm_sales_details"), dim_products(spark, source_dir),
                           dim_customers(spark, source_dir))


def sales_star_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.sales_star_flat(_cleansed(spark, source_dir, "crm_sales_details"), dim_products(spark, source_dir),
                                dim_customers(spark, source_dir))


# ---- reports ------------------------------------------------------------------

def revenue_by_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_country_category(sales_star_flat(spark, source_dir))


def _star_report(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return getattr(reports, name)(sales_star_flat(spark, source_dir))
    job.__name__ = name
    job.__doc__ = getattr(reports, name).__doc__
    return job


sales_by_month = _star_report("sales_by_month")
sales_running_totals = _star_report("sales_running_totals")
top_products_by_revenue = _star_report("top_products_by_revenue")
top_customers_per_country = _star_report("top_customers_per_country")
category_revenue_share = _star_report("category_revenue_share")
product_yearly_performance = _star_report("product_yearly_performance")
customer_report = _star_report("customer_report")
product_report = _star_report("product_report")
sales_by_age_band_gender = _star_report("sales_by_age_band_gender")
shipping_lead_times = _star_report("shipping_lead_times")
gross_margin_by_category = _star_report("gross_margin_by_category")
customer_cohorts = _star_report("customer_cohorts")
product_pairs_in_orders = _star_report("product_pairs_in_orders")
sales_by_product_line_and_country = _star_report("sales_by_product_line_and_country")


def aggregated_sales_table(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store sales by year, country and category, with all subtotals, in the reporting layer."""
    wh = Warehouse.for_session(spark, warehouse_dir)
    wh.create_layers()
    return wh.write_version(reports.aggregated_sales(sales_star_flat(spark, source_dir)), "gold", "aggregated_sales")


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(sales_star_flat(spark, source_dir))


def approx_sales_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_sales_quantiles_by_category(sales_star_flat(spark, source_dir))


def approx_top_products_by_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products_by_lines(fact_sales(spark, source_dir))


def forecast_monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.forecast_monthly_category_sales(sales_star_flat(spark, source_dir))


def customer_value_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_value_segments(sales_star_flat(spark, source_dir))


def predict_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.predict_returning_customers(sales_star_flat(spark, source_dir))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per customer of any source, with conflicts settled."""
    return master.customer_master(_cleansed(spark, source_dir, "crm_cust_info"), _cleansed(spark, source_dir, "erp_cust_az12"),
                                  _cleansed(spark, source_dir, "erp_loc_a101"))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines dated long before the others of their load."""
    return order_lines.late_order_lines(_cleansed(spark, source_dir, "crm_sales_details"), read_raw_table(spark, source_dir, "crm_sales_loads"))


def sales_at_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines costed at the product version valid on their order date."""
    return order_lines.sales_at_product_version(_cleansed(spark, source_dir, "crm_sales_details"), _cleansed(spark, source_dir, "crm_prd_info"))


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per month in the raw, cleansed and reporting layers."""
    return order_lines.reconcile_sales_layers(read_raw_table(spark, source_dir, "crm_sales_details"),
                                              sales_star_flat(spark, source_dir))


def customer_source_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many CRM customers the ERP demographics and locations enrich."""
    return reports.customer_source_coverage(_cleansed(spark, source_dir, "crm_cust_info"),
                                            _cleansed(spark, source_dir, "erp_cust_az12"),
                                            _cleansed(spark, source_dir, "erp_loc_a101"))


def check_order_line_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lines disagree on customer or dates."""
    return checks.check_order_line_agreement(_cleansed(spark, source_dir, "crm_sales_details"))


def repeated_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines delivered more than once, with their number of copies."""
    return repeated_rows(read_raw_table(spark, source_dir, "crm_sales_details"), "copies")


# ---- data-quality checks and profiles -----------------------------------------

def check_customer_id_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_customer_id_keys(_cleansed(spark, source_dir, "crm_cust_info"))


def check_product_id_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_id_keys(_cleansed(spark, source_dir, "crm_prd_info"))


def check_text_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_text_whitespace(read_raw_table(spark, source_dir, "crm_prd_info"),
                                        _cleansed(spark, source_dir, "crm_prd_info"),
                                        read_raw_table(spark, source_dir, "erp_px_cat_g1v2"))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_cost(_cleansed(spark, source_dir, "crm_prd_info"))


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_product_date_order(_cleansed(spark, source_dir, "crm_prd_info"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_date_order(_cleansed(spark, source_dir, "crm_sales_details"))


def check_sales_unknown_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_unknown_product(_cleansed(spark, source_dir, "crm_sales_details"), _cleansed(spark, source_dir, "crm_prd_info"))


def check_sales_unknown_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_unknown_customer(read_raw_table(spark, source_dir, "crm_sales_details"),
                                               _cleansed(spark, source_dir, "crm_cust_info"))


def check_erp_customer_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_erp_customer_orphans(read_raw_table(spark, source_dir, "erp_cust_az12"),
                                             _cleansed(spark, source_dir, "crm_cust_info"))


def check_location_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_location_orphans(read_raw_table(spark, source_dir, "erp_loc_a101"),
                                         _cleansed(spark, source_dir, "crm_cust_info"))


def check_unused_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unused_categories(read_raw_table(spark, source_dir, "erp_px_cat_g1v2"),
                                          _cleansed(spark, source_dir, "crm_prd_info"))


def check_compact_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_compact_dates(read_raw_table(spark, source_dir, "crm_sales_details"))


def check_sales_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_sales_consistency(_cleansed(spark, source_dir, "crm_sales_details"))


def check_birthdate_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_birthdate_range(_cleansed(spark, source_dir, "erp_cust_az12"), DEFAULT_AS_OF)


def profile_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_code_domains(_cleansed(spark, source_dir, "crm_cust_info"), _cleansed(spark, source_dir, "crm_prd_info"),
                                       _cleansed(spark, source_dir, "erp_cust_az12"),
                                       _cleansed(spark, source_dir, "erp_px_cat_g1v2"))


def profile_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_gender_mapping(read_raw_table(spark, source_dir, "erp_cust_az12"))


def profile_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.profile_country_mapping(read_raw_table(spark, source_dir, "erp_loc_a101"))


def check_surrogate_key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_surrogate_key_uniqueness(dim_customers(spark, source_dir), dim_products(spark, source_dir))


def check_gold_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_gold_natural_keys(dim_customers(spark, source_dir), dim_products(spark, source_dir))


def check_star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_star_integrity(sales_star_flat(spark, source_dir))


def _raw_and_cleansed(spark: SparkSession, source_dir: str):
    raw = {t: read_raw_table(spark, source_dir, t) for t in schemas.TABLE_ORDER}
    cleansed = {t: silver.cleanse(t, raw[t], DEFAULT_AS_OF, DEFAULT_LOADED_AT) for t in schemas.TABLE_ORDER}
    return raw, cleansed


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue changed with later deliveries."""
    return order_deliveries.revenue_restatements(_cleansed(spark, source_dir, "crm_sales_details"), read_raw_table(spark, source_dir, "crm_sales_loads"))


def _kept(cleansed: DataFrame) -> DataFrame:
    """The table written once and read back; if it can't be cleansed it stays a plan, whose error each check on it reports."""
    try:
        return stored(cleansed)
    except PySparkException:
        return cleansed


def quality_suite_silver(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run every raw and cleansed-layer check, keep each check's violating rows
    as an audit table, and store the per-check summary.

    Several checks read the same cleansed tables, so each is cleansed and stored once.
    """
    raw, cleansed = _raw_and_cleansed(spark, source_dir)
    cleansed = {t: _kept(df) for t, df in cleansed.items()}
    wh = Warehouse.for_session(spark, warehouse_dir)
    wh.create_layers()
    return checks.run_suite(wh, checks.silver_layer_checks(raw, cleansed, DEFAULT_AS_OF), "quality_suite_silver")


def quality_suite_gold(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the star-schema checks, keep their violating rows and store the summary."""
    _, cleansed = _raw_and_cleansed(spark, source_dir)
    dc = gold.dim_customers(cleansed["crm_cust_info"], cleansed["erp_cust_az12"], cleansed["erp_loc_a101"])
    dp = gold.dim_products(cleansed["crm_prd_info"], cleansed["erp_px_cat_g1v2"])
    star = gold.sales_star_flat(cleansed["crm_sales_details"], dp, dc)
    wh = Warehouse.for_session(spark, warehouse_dir)
    wh.create_layers()
    return checks.run_suite(wh, checks.gold_layer_checks(dc, dp, star), "quality_suite_gold")


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each column of the raw tables holds: missing, blank, padded, distinct and most common values."""
    return profiles.profile_columns({t: read_raw_table(spark, source_dir, t) for t in schemas.TABLE_ORDER})


def preview_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten rows of each raw table, in long form, to browse the extracts."""
    return warehouse.preview({t: read_raw_table(spark, source_dir, t) for t in schemas.TABLE_ORDER})


def validate_bronze_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values the cleansed load would reject; empty means the load can run."""
    return warehouse.validate_bronze_types({t: read_raw_table(spark, source_dir, t) for t in schemas.TABLE_ORDER})
