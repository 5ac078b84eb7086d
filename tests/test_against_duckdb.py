"""Each job over the given tables equals an independent DuckDB statement of it.

Runs over the smallest table set and over the copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from strata import jobs
from strata.plans import checks_sql, gold_sql, order_deliveries_sql, order_lines_sql, reports_sql, silver_sql
from tests.compare import assert_same_rows, duckdb_over

CASES = {
    "silver_customers": silver_sql.CLEANSED_CUSTOMERS,
    "silver_products": silver_sql.CLEANSED_PRODUCTS,
    "silver_sales": silver_sql.CLEANSED_SALES,
    "silver_erp_customers": silver_sql.CLEANSED_ERP_CUSTOMERS,
    "silver_erp_locations": silver_sql.CLEANSED_LOCATIONS,
    "silver_erp_categories": silver_sql.CLEANSED_CATEGORIES,
    "dim_customers": gold_sql.CUSTOMER_DIMENSION,
    "dim_products": gold_sql.PRODUCT_DIMENSION,
    "fact_sales": gold_sql.SALES_FACT,
    "sales_star_flat": gold_sql.FLAT_STAR,
    "revenue_by_country_category": reports_sql.REVENUE_BY_COUNTRY_CATEGORY,
    "check_customer_id_keys": checks_sql.REPEATED_CUSTOMER_IDS,
    "check_product_id_keys": checks_sql.REPEATED_PRODUCT_IDS,
    "check_text_whitespace": checks_sql.PADDED_TEXT,
    "check_product_cost": checks_sql.BAD_PRODUCT_COST,
    "check_product_date_order": checks_sql.PRODUCT_END_BEFORE_START,
    "check_sales_date_order": checks_sql.ORDER_AFTER_SHIP_OR_DUE,
    "check_sales_unknown_product": checks_sql.SALES_WITH_UNKNOWN_PRODUCT,
    "check_sales_unknown_customer": checks_sql.SALES_WITH_UNKNOWN_CUSTOMER,
    "check_erp_customer_orphans": checks_sql.ERP_CUSTOMER_ORPHANS,
    "check_location_orphans": checks_sql.LOCATION_ORPHANS,
    "check_unused_categories": checks_sql.UNUSED_CATEGORIES,
    "check_compact_dates": checks_sql.BAD_COMPACT_DATES,
    "check_sales_consistency": checks_sql.INCONSISTENT_SALES,
    "check_birthdate_range": checks_sql.BIRTHDATES_OUT_OF_RANGE,
    "profile_code_domains": checks_sql.CODE_DOMAINS,
    "profile_gender_mapping": checks_sql.GENDER_DECODING,
    "profile_country_mapping": checks_sql.COUNTRY_NORMALISATION,
    "check_surrogate_key_uniqueness": checks_sql.REPEATED_SURROGATE_KEYS,
    "check_gold_natural_keys": checks_sql.REPEATED_NATURAL_KEYS,
    "check_star_integrity": checks_sql.DISCONNECTED_FACTS,
    "sales_by_month": reports_sql.MONTHLY_SALES,
    "sales_running_totals": reports_sql.YEAR_TO_DATE_SALES,
    "top_products_by_revenue": reports_sql.TOP_TEN_PRODUCTS,
    "top_customers_per_country": reports_sql.TOP_THREE_CUSTOMERS_PER_COUNTRY,
    "category_revenue_share": reports_sql.CATEGORY_SHARES,
    "product_yearly_performance": reports_sql.PRODUCT_YEARS,
    "customer_report": reports_sql.CUSTOMER_PROFILES,
    "product_report": reports_sql.PRODUCT_PROFILES,
    "sales_by_age_band_gender": reports_sql.AGE_BAND_GENDER_SALES,
    "shipping_lead_times": reports_sql.SHIPPING_BY_MONTH,
    "gross_margin_by_category": reports_sql.CATEGORY_MARGINS,
    "customer_cohorts": reports_sql.COHORT_RETENTION,
    "product_pairs_in_orders": reports_sql.FREQUENT_PRODUCT_PAIRS,
    "repeated_sales_lines": reports_sql.REPEATED_RAW_SALES_LINES,
    "approx_top_products_by_lines": reports_sql.PRODUCTS_ON_OVER_ONE_PERCENT_OF_LINES,
    "customer_source_coverage": reports_sql.CUSTOMER_SOURCE_COVERAGE,
    "check_order_line_agreement": checks_sql.ORDERS_WITH_DISAGREEING_LINES,
    "validate_bronze_types": checks_sql.REJECTED_RAW_VALUES,
    "sales_by_product_line_and_country": reports_sql.PRODUCT_LINE_COUNTRY_SALES,
    "customer_master": order_lines_sql.MASTER_CUSTOMERS,
    "late_order_lines": order_lines_sql.LATE_LINES,
    "sales_at_product_version": order_lines_sql.SALES_WITH_VERSION_COST,
    "reconcile_sales_layers": order_lines_sql.SALES_BY_LAYER,
    "incremental_sales_load": order_deliveries_sql.DELIVERED_SALES,
    "aggregated_sales_table": reports_sql.SALES_WITH_SUBTOTALS,
    "profile_raw_columns": checks_sql.COLUMN_PROFILES,
    "revenue_restatements": order_deliveries_sql.RESTATED_REVENUE,
}
ORDERED = {"check_sales_consistency", "profile_country_mapping"}


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duckdb_over(d) for d in _folders(data_root)}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, connections, name):
    for folder, con in connections.items():
        assert_same_rows(getattr(jobs, name)(spark, folder), con, CASES[name], ordered=name in ORDERED)
