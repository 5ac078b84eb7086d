"""Cleansing of the six raw tables into typed silver tables.

Each function takes the raw (all-text) DataFrame and returns the cleansed one
in the declared column order, ending with the ``dwh_create_date`` audit column.
They are lazy: nothing runs until the result is written or read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import (
    is_raw_null,
    map_codes,
    match_key,
    normalize_country,
    null_after,
    parse_compact_date,
    parse_iso_date,
    remove_separator,
    repair_price,
    repair_sales,
    split_composite_key,
    strict_int,
    strict_iso_date,
    strip_prefix,
    trim_spaces,
    wall_clock,
    whole_number,
)
from strata.operators import conform_to_schema, derive_end_dates, drop_null_keys, keep_latest

# Defaults used when a caller pins neither the as-of date nor the load time.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)


def _stamp(loaded_at):
    """The audit column: a fixed load time, or a column holding one."""
    return wall_clock(loaded_at).alias("dwh_create_date")


def _finish(df: DataFrame, table: str) -> DataFrame:
    return conform_to_schema(df, schemas.SILVER_DDL[table])


CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_record_order() -> list:
    """Which raw record of a customer id wins: the latest create date (NULL
    last), then the other columns ascending, NULLs first."""
    return [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_TIEBREAK]


def latest_customer_records(raw: DataFrame, extra_order: list | None = None) -> DataFrame:
    """The winning raw record per raw customer id; rows without an id are dropped."""
    return keep_latest(drop_null_keys(raw, ["cst_id"]), ["cst_id"], customer_record_order() + (extra_order or []))


def project_customers(latest: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Cleansed columns of winning raw customer records."""
    out = latest.select(
        strict_int("cst_id", "cst_id").alias("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", schemas.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        map_codes("cst_gndr", schemas.CRM_GENDER_CODES).alias("cst_gndr"),
        strict_iso_date("cst_create_date", "cst_create_date").alias("cst_create_date"),
        _stamp(loaded_at),
    )
    return _finish(out, "crm_cust_info")


def silver_customers(raw: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """One record per raw customer id: the newest by create date.

    Rows without an id are dropped first.  Ids group by their raw text, so
    ``'0011063'`` and ``'11063'`` stay apart (and later both read as 11063).
    Ties on the create date go to the other columns, ascending, NULLs first.
    Names lose surrounding spaces; marital status and gender are decoded.
    A kept id or create date that does not convert stops the job.
    """
    return project_customers(latest_customer_records(raw), loaded_at)


PRODUCT_VERSION_ORDER = ["prd_start_dt", "prd_id", "_raw_key", "prd_nm", "_raw_cost", "_raw_line", "_raw_end"]


def typed_products(raw: DataFrame) -> DataFrame:
    """Typed product versions that still carry the raw columns the version
    history is ordered and grouped by."""
    return raw.select(
        whole_number("prd_id").alias("prd_id"),
        F.col("prd_key").alias("_raw_key"),
        F.col("prd_nm"),
        whole_number("prd_cost", default=0).alias("prd_cost"),
        map_codes("prd_line", schemas.PRODUCT_LINE_CODES).alias("prd_line"),
        strict_iso_date("prd_start_dt", "prd_start_dt").alias("prd_start_dt"),
        F.col("prd_cost").alias("_raw_cost"),
        F.col("prd_line").alias("_raw_line"),
        F.col("prd_end_dt").alias("_raw_end"),
    )


def date_product_versions(typed: DataFrame) -> DataFrame:
    """End each version the day before the next version of the same raw key
    (ignoring case and trailing spaces) starts; the last stays open."""
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_VERSION_ORDER]
    return derive_end_dates(typed, [match_key("_raw_key")], "prd_start_dt", order, "prd_end_dt")


def project_products(dated: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Cleansed columns of dated product versions."""
    cat_id, number = split_composite_key(F.col("_raw_key"))
    out = dated.select(
        "prd_id", cat_id.alias("cat_id"), number.alias("prd_key"), "prd_nm", "prd_cost",
        "prd_line", "prd_start_dt", "prd_end_dt", _stamp(loaded_at),
    )
    return _finish(out, "crm_prd_info")


def silver_products(raw: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Product versions with category id, default cost, decoded line and
    rebuilt end dates.

    The source end date is ignored: versions of the same raw ``prd_key``
    (compared ignoring case and trailing spaces) are ordered by start date and
    id, and each ends the day before the next one starts.  The window runs on
    the raw key, before the key is shortened.  A start date that does not
    parse stops the job.
    """
    return project_products(date_product_versions(typed_products(raw)), loaded_at)


def sales_columns() -> list:
    """The cleansed columns of raw order lines: typed ids and quantities, parsed
    dates, and sales and price repaired from each other."""
    s = whole_number("sls_sales")
    q = whole_number("sls_quantity")
    p = whole_number("sls_price")
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        whole_number("sls_cust_id").alias("sls_cust_id"),
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales(s, q, p, is_raw_null("sls_sales")).alias("sls_sales"),
        q.alias("sls_quantity"),
        repair_price(s, q, p, is_raw_null("sls_price")).alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Cleansed order lines.  No row is dropped: this is a map-only projection."""
    return _finish(raw.select(*sales_columns(), _stamp(loaded_at)), "crm_sales_details")


def silver_erp_customers(raw: DataFrame, as_of=DEFAULT_AS_OF, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """ERP demographics: one leading ``NAS`` removed from the key, birthdates
    parsed with future ones removed, gender decoded.  No deduplication."""
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after(parse_iso_date(trim_spaces("bdate")), as_of).alias("bdate"),
        map_codes("gen", schemas.ERP_GENDER_CODES).alias("gen"),
        _stamp(loaded_at),
    )
    return _finish(out, "erp_cust_az12")


def silver_erp_locations(raw: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Customer locations: dashes removed from the key, country spellings
    mapped to codes.  No deduplication."""
    out = raw.select(
        remove_separator("cid", "-").alias("cid"),
        normalize_country("cntry", schemas.COUNTRY_SYNONYMS).alias("cntry"),
        _stamp(loaded_at),
    )
    return _finish(out, "erp_loc_a101")


def silver_erp_categories(raw: DataFrame, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Product categories with their three text columns trimmed; ids untouched."""
    out = raw.select(
        F.col("id"),
        trim_spaces("cat").alias("cat"),
        trim_spaces("subcat").alias("subcat"),
        trim_spaces("maintenance").alias("maintenance"),
        _stamp(loaded_at),
    )
    return _finish(out, "erp_px_cat_g1v2")


def cleanse(table: str, raw: DataFrame, as_of=DEFAULT_AS_OF, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Cleansed form of one raw table, by table name."""
    if table == "crm_cust_info":
        return silver_customers(raw, loaded_at)
    if table == "crm_prd_info":
        return silver_products(raw, loaded_at)
    if table == "crm_sales_details":
        return silver_sales(raw, loaded_at)
    if table == "erp_cust_az12":
        return silver_erp_customers(raw, as_of, loaded_at)
    if table == "erp_loc_a101":
        return silver_erp_locations(raw, loaded_at)
    if table == "erp_px_cat_g1v2":
        return silver_erp_categories(raw, loaded_at)
    raise ValueError(f"unknown table {table!r}")
