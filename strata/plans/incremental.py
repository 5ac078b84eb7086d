"""Incremental maintenance of cleansed tables from successive deliveries.

Merged tables are partitioned by a hash of their key.  A merge reads and writes
only the partitions that the delivery's keys fall in, as new files, and the catalog
is then switched to them as a set.  Readers never see half a merge, and an
interrupted one leaves the previous contents current.  The first merge after a full
load starts from the raw rows that were loaded.  A delivery applied a second time
since then is recognised and changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import match_key, split_composite_key, wall_clock, whole_number
from strata.plans import silver
from strata.sources.warehouse import Warehouse


#: Stands in the delivery log for a full load, which makes earlier entries void.
FULL_LOAD = "full load"


#: About how many rows a partition of a merged table holds; small tables have this many partitions.
PART_ROWS, FEWEST_PARTS = 1_000_000, 16


def _delivery_log(wh: Warehouse) -> str:
    return wh.bind_table("audit", "applied_deliveries", "target string, delivery_id string, applied_at timestamp, source string")


def _already_applied(wh: Warehouse, target: str, delivery_id: str) -> bool:
    log = wh.spark.table(_delivery_log(wh)).where(F.col("target") == target)
    last = {r["delivery_id"]: r["at"] for r in log.where(F.col("delivery_id").isin(delivery_id, FULL_LOAD))
            .groupBy("delivery_id").agg(F.max("applied_at").alias("at")).collect()}
    return delivery_id in last and (FULL_LOAD not in last or last[delivery_id] > last[FULL_LOAD])


STATES = {"crm_cust_info": "crm_cust_info_records", "crm_prd_info": "crm_prd_info_versions"}


def note_full_load(wh: Warehouse, table: str) -> None:
    """After a full load of a cleansed table, merges start anew from the raw rows it was made of."""
    if table not in STATES:
        return
    state = wh.name("silver", STATES[table])
    _log_delivery(wh, state, FULL_LOAD, wh.location("bronze", table) if wh.owns("bronze", table) else None)
    wh.spark.sql(f"DROP TABLE IF EXISTS {state}")


def _loaded(wh: Warehouse, table: str) -> tuple[DataFrame, dt.datetime] | None:
    """The raw rows behind the cleansed table, and when they were loaded; None before any load.

    The raw table may have been replaced since, so its files of that time are read.
    """
    cleansed = wh.current("silver", table)
    if cleansed is None:
        return None
    log = wh.spark.table(_delivery_log(wh)).where((F.col("target") == wh.name("silver", STATES[table])) & (F.col("delivery_id") == FULL_LOAD))
    last = log.agg(F.max_by("source", "applied_at")).first()[0]
    if last is None:
        raise ValueError(f"{table} was loaded without its raw table, which a merge needs; load that first")
    raw = wh.spark.read.schema(schemas.bronze_schema(table)).option("recursiveFileLookup", True).parquet(last)
    return raw, cleansed.agg(F.max("dwh_create_date")).first()[0] or dt.datetime.now()


def _log_delivery(wh: Warehouse, target: str, delivery_id: str, source: str | None = None) -> None:
    row = wh.spark.createDataFrame([(target, delivery_id, dt.datetime.now(), source)],
                                   "target string, delivery_id string, applied_at timestamp, source string")
    row.write.insertInto(_delivery_log(wh))


def _merge(wh: Warehouse, table: str, delivery: DataFrame, delivery_id: str, delivered_at: dt.datetime,
           merge: Callable[..., DataFrame], cleanse: Callable[..., DataFrame], key: dict[str, Column]) -> DataFrame:
    """Apply a delivery to the stored records of ``table`` and to the cleansed table itself.

    ``key`` tells the merge key from a delivered, a stored and a cleansed row.
    """
    wh.create_layers()
    stored_as = STATES[table]
    state = wh.current("silver", stored_as)
    if _already_applied(wh, wh.name("silver", stored_as), delivery_id):
        return _without_part(wh.read("silver", table))
    if state is None:
        loaded = _loaded(wh, table)
        # The column's name tells how many partitions there are, so later merges hash alike.
        parts = FEWEST_PARTS + (loaded[0] if loaded else delivery).count() // PART_ROWS
        column = f"part_of_{parts}"
        old = merge(None, loaded[0], FULL_LOAD, loaded[1]) if loaded else None
    else:
        column = state.columns[-1]
        parts = int(column.removeprefix("part_of_"))
        touched = [r[0] for r in delivery.select(_part(key["delivered"], parts)).distinct().collect()]
        old = state.where(F.col(column).isin(touched)).drop(column)
    merged = merge(old, delivery, delivery_id, delivered_at).withColumn(column, _part(key["stored"], parts))
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in merged.schema)
    records = wh.new_partitions(merged, "silver", stored_as, ddl, column)
    if records:
        written = wh.spark.read.schema(merged.schema).parquet(records[0].path.rpartition("/")[0])
        cleansed = cleanse(written, loaded_at=F.col("dwh_create_date")).withColumn(column, _part(key["cleansed"], parts))
        wh.publish(records + wh.new_partitions(cleansed, "silver", table, f"{schemas.silver_table_ddl(table)}, {column} int", column))
    elif not wh.owns("silver", table):
        wh.write_version(cleanse(merged, loaded_at=F.col("dwh_create_date")), "silver", table, schemas.silver_table_ddl(table))
    _log_delivery(wh, wh.name("silver", stored_as), delivery_id)
    return _without_part(wh.read("silver", table))


def _part(key: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _without_part(table: DataFrame) -> DataFrame:
    return table.drop(*[c for c in table.columns if c.startswith("part_of_")])


# ---- customers ------------------------------------------------------------------

def merge_customer_records(state: DataFrame | None, delivery: DataFrame, delivery_id: str,
                           delivered_at) -> DataFrame:
    """New winning raw record per raw customer id, from the stored winners and
    a delivery of raw rows.

    The winner order is total, so the winner over (old winners + delivery)
    is the winner over every row delivered so far.  On a full tie the stored
    record stays, keeping its write time.  Only ids present in the delivery
    are ranked again; the other stored winners pass through, so a small
    delivery's id set can be broadcast and the stored state is not shuffled.
    """
    new = (delivery.where(F.col("cst_id").isNotNull())
           .withColumn("dwh_create_date", wall_clock(delivered_at))
           .withColumn("_delivery", F.lit(delivery_id)).withColumn("_incoming", F.lit(1)))
    if state is None:
        return silver.latest_customer_records(new, [F.col("_incoming").asc()]).drop("_incoming")
    ids = new.select("cst_id").distinct()
    touched = state.join(ids, "cst_id", "left_semi").withColumn("_incoming", F.lit(0))
    untouched = state.join(ids, "cst_id", "left_anti")
    ranked = silver.latest_customer_records(touched.unionByName(new), [F.col("_incoming").asc()]).drop("_incoming")
    return untouched.unionByName(ranked.select(*untouched.columns))


def upsert_customers(wh: Warehouse, delivery: DataFrame, delivery_id: str,
                     delivered_at: dt.datetime | None = None) -> DataFrame:
    """Merge one raw customer delivery into the cleansed customer table.

    Keeps, per raw customer id, the record the full cleansing would keep over
    all deliveries so far.  Returns the cleansed table.
    """
    number = whole_number("cst_id")
    return _merge(wh, "crm_cust_info", delivery, delivery_id, delivered_at or dt.datetime.now(), merge_customer_records,
                  silver.project_customers, {"delivered": number, "stored": number, "cleansed": F.col("cst_id")})


# ---- product versions -------------------------------------------------------------

def merge_product_versions(state: DataFrame | None, delivery: DataFrame, delivery_id: str,
                           delivered_at) -> DataFrame:
    """Product history after adding one delivery of raw product rows.

    New versions are inserted; only products whose raw key occurs in the
    delivery are re-dated (their versions are ordered again and each ends the
    day before its successor starts).  All other rows pass through unchanged.
    """
    typed = (silver.typed_products(delivery)
             .withColumn("dwh_create_date", wall_clock(delivered_at))
             .withColumn("_delivery", F.lit(delivery_id)))
    if state is None:
        return silver.date_product_versions(typed)
    keys = typed.select(match_key("_raw_key").alias("_k")).distinct()
    # Rows of this delivery already stored (an interrupted earlier attempt) are replaced.
    old = state.where(F.col("_delivery") != F.lit(delivery_id)).withColumn("_k", match_key("_raw_key"))
    touched = old.join(keys, old["_k"].eqNullSafe(keys["_k"]), "left_semi").drop("_k", "prd_end_dt")
    untouched = old.join(keys, old["_k"].eqNullSafe(keys["_k"]), "left_anti").drop("_k")
    redated = silver.date_product_versions(touched.unionByName(typed))
    return untouched.unionByName(redated.select(*untouched.columns))


def merge_products(wh: Warehouse, delivery: DataFrame, delivery_id: str,
                   delivered_at: dt.datetime | None = None) -> DataFrame:
    """Merge one raw product delivery into the product version history and
    the cleansed product table.  Returns the cleansed table."""
    number = lambda raw_key: match_key(split_composite_key(F.col(raw_key))[1])
    return _merge(wh, "crm_prd_info", delivery, delivery_id, delivered_at or dt.datetime.now(), merge_product_versions,
                  silver.project_products, {"delivered": number("prd_key"), "stored": number("_raw_key"), "cleansed": match_key("prd_key")})


# ---- type-2 history of dimension attributes ----------------------------------------

def one_row_per_key(snapshot: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Collapse repeated keys (join fan-out) to one deterministic attribute set:
    the smallest by the tracked columns in order."""
    pick = F.min(F.struct(*[F.col(c) for c in tracked])).alias("_v")
    return snapshot.groupBy(key).agg(pick).select(key, *[F.col(f"_v.{c}").alias(c) for c in tracked])


def _same(a: list[Column], b: list[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def scd2_merge(history: DataFrame | None, snapshot: DataFrame, key: str, tracked: list[str],
               load_date: dt.date) -> DataFrame:
    """Type-2 history after one load.

    ``history`` has ``key``, the tracked columns, ``valid_from``, ``valid_to``
    (NULL while current), ``is_current`` and ``version``.  A key whose tracked
    values changed gets its current version closed the day before
    ``load_date`` and a new current version from ``load_date``; a new key gets
    version 1.  Keys absent from the snapshot keep their current version.
    """
    snap = one_row_per_key(snapshot, key, tracked)
    day = F.lit(load_date).cast("date")
    if history is None:
        return snap.select(key, *tracked, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                           F.lit(True).alias("is_current"), F.lit(1).alias("version"))
    closed = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("h")
    s = snap.alias("s")
    j = cur.join(s, F.col(f"h.{key}") == F.col(f"s.{key}"), "full_outer")
    h_cols = [F.col(f"h.{c}") for c in tracked]
    s_cols = [F.col(f"s.{c}") for c in tracked]
    has_h, has_s = F.col(f"h.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    changed = has_h & has_s & ~_same(h_cols, s_cols)
    keep = j.where(has_h & ~changed).select(
        F.col(f"h.{key}").alias(key), *[F.col(f"h.{c}").alias(c) for c in tracked],
        "h.valid_from", "h.valid_to", "h.is_current", "h.version")
    close = j.where(changed).select(
        F.col(f"h.{key}").alias(key), *[F.col(f"h.{c}").alias(c) for c in tracked],
        "h.valid_from", F.date_sub(day, 1).alias("valid_to"), F.lit(False).alias("is_current"), "h.version")
    opened = j.where(has_s & (~has_h | changed)).select(
        F.col(f"s.{key}").alias(key), *[F.col(f"s.{c}").alias(c) for c in tracked],
        day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"),
        (F.coalesce(F.col("h.version"), F.lit(0)) + 1).alias("version"))
    return closed.unionByName(keep).unionByName(close).unionByName(opened)


def record_dimension_history(wh: Warehouse, snapshot: DataFrame, key: str, tracked: list[str],
                             load_date: dt.date, table: str = "dim_customers_history") -> DataFrame:
    """Apply one dimension snapshot to the stored type-2 history table.

    A load date that is already recorded changes nothing; an older one raises an
    error, since it would have to rewrite versions that followed it.
    """
    wh.create_layers()
    history = wh.current("gold", table)
    newest = None if history is None else history.agg(F.max("valid_from")).first()[0]
    if newest is not None and newest > load_date:
        raise ValueError(f"snapshot of {load_date} is older than the recorded load of {newest}")
    if newest == load_date:
        return history
    return wh.write_version(scd2_merge(history, snapshot, key, tracked, load_date), "gold", table)


def versions_valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The version of each key that was valid on ``day``."""
    d = F.lit(day).cast("date")
    return history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d)))
