"""Erasing customers from every layer of the warehouse, on their request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import match_key, remove_separator, strip_prefix, whole_number
from strata.plans import incremental
from strata.plans.warehouse import bronze_table_ddl, run_check_suites
from strata.sources.warehouse import Version, Warehouse

#: How each ERP table's customer key becomes that of the CRM.
_ERP_KEYS = {"erp_cust_az12": lambda: strip_prefix("cid", "NAS"), "erp_loc_a101": lambda: remove_separator("cid", "-")}


def _next_version(wh: Warehouse, layer: str, table: str, rows: DataFrame, ddl: str) -> list[Version]:
    """New contents of a table, partitioned as it is now."""
    parts = [c.name for c in wh.spark.catalog.listColumns(wh.name(layer, table)) if c.isPartition]
    if not parts:
        return [wh.new_version(rows, layer, table, ddl)]
    held = [r[0] for r in wh.read(layer, table).select(parts[0]).distinct().collect()]
    declared = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wh.read(layer, table).schema)
    return wh.new_partitions(rows, layer, table, declared, parts[0], replaced=held)


def _marked(rows: DataFrame, erased: DataFrame, value: Column, mark: str) -> DataFrame:
    """Add whether ``value`` is among the erased ones; a null never is."""
    return rows.join(erased.select(F.col("value").alias("__value"), F.lit(True).alias(mark)), value == F.col("__value"), "left").drop("__value")


def erase_customers(wh: Warehouse, requests: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Erase the customers whose ids are in the first column of ``requests``.

    Their rows leave the raw and the cleansed customer, demographics and location
    tables, also where another id carries one of their keys; keys match ignoring
    letter case and trailing spaces.  Sales lines stay, without a customer id.
    All tables become current as a set.  The check suites, whose results may quote
    customers, then run again; the reporting views follow by themselves.  Returns
    layer, table_name, rows_removed and rows_unlinked per table.  Ids that the raw
    customer table doesn't hold erase nothing, so a second run changes nothing.
    Files of earlier versions stay on disk until they are removed, and malformed lines
    that a load set aside are not searched.
    """
    wh.create_layers()
    asked = requests.select(F.col(requests.columns[0]).cast("int").alias("asked")).distinct()
    found = wh.read("bronze", "crm_cust_info").select(whole_number("cst_id").alias("id"), match_key("cst_key").alias("key")).join(
        asked, F.col("id") == F.col("asked"), "left_semi")
    found = wh.write_version(found.distinct(), "audit", "erasure_in_progress")
    ids = found.select(F.col("id").alias("value")).distinct()
    keys = found.select(F.col("key").alias("value")).where("value IS NOT NULL").distinct()

    versions, counts = [], []
    merged = [t for t in incremental.STATES.values() if t.startswith("crm_cust_info") and wh.owns("silver", t)]
    for layer, table in [*((layer, t) for layer in ("bronze", "silver") for t in schemas.TABLE_ORDER), *(("silver", t) for t in merged)]:
        seen, rows = Observation(), wh.read(layer, table)
        columns = rows.columns
        if table == "crm_sales_details":
            rows = _marked(rows, ids, whole_number("sls_cust_id") if layer == "bronze" else F.col("sls_cust_id"), "__gone")
            rows = rows.withColumn("sls_cust_id", F.when(F.col("__gone").isNull(), F.col("sls_cust_id")))
        elif table.startswith("crm_cust_info"):
            rows = _marked(rows, ids, whole_number(F.col("cst_id").cast("string")), "__by_id")
            rows = _marked(rows, keys, match_key("cst_key"), "__by_key").withColumn("__gone", F.coalesce("__by_id", "__by_key"))
        elif table in _ERP_KEYS:
            rows = _marked(rows, keys, match_key(_ERP_KEYS[table]() if layer == "bronze" else "cid"), "__gone")
        else:
            counts.append((layer, table, 0, 0))
            continue
        rows = rows.observe(seen, F.count("__gone").alias("gone"))
        unlinked = table == "crm_sales_details"
        kept = (rows if unlinked else rows.where("__gone IS NULL")).select(*columns)
        ddl = bronze_table_ddl(table) if layer == "bronze" else schemas.silver_table_ddl(table) if table in schemas.TABLE_ORDER else ""
        new = _next_version(wh, layer, table, kept, ddl)
        gone = seen.get["gone"]
        if gone:
            versions += new
        if table in schemas.TABLE_ORDER:
            counts.append((layer, table, 0 if unlinked else gone, gone if unlinked else 0))
    if versions:
        wh.publish(versions)
        if not merged:
            incremental.note_full_load(wh, "crm_cust_info")
        run_check_suites(wh, as_of or dt.date.today())
    wh.spark.sql(f"DROP TABLE {wh.name('audit', 'erasure_in_progress')}")
    return wh.spark.createDataFrame(counts, "layer string, table_name string, rows_removed bigint, rows_unlinked bigint")
