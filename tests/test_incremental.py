"""Incremental merges equal the full cleansing over everything delivered."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from strata import schemas
from strata.plans import incremental, silver
from strata.sources.warehouse import Warehouse
from tests.compare import normalise

CUSTOMER_DELIVERIES = [
    [("1", "CU1", "Ann", "Lee", "S", "F", "2015-01-01"), ("2", "CU2", "Bo", "Ng", "M", "M", "2015-01-01")],
    [("1", "CU1", "Ann ", "Lee", "M", "F", "2014-01-01"), ("01", "CU1", "Ann", "Lee", "S", "F", "2016-01-01"),
     (None, "CU3", "X", "Y", "S", "F", "2016-01-01")],
    [("2", "CU2", "Bo", "Ng", "S", "M", "2016-06-01"), ("2", "CU2", "Bo", "Ng", "S", "M", None)],
]
PRODUCT_DELIVERIES = [
    [("1", "AA-BB-X1", "x", "10", "M", "2011-07-01", None), ("5", "CC-DD-Y1", "y", "5", "R", "2012-07-01", None)],
    [("2", "aa-bb-x1", "x", "11", "M", "2012-07-01", None), ("0", "AA-BB-X1", "x", "9", "M", "2010-07-01", None)],
    [("3", "AA-BB-X1 ", "x", "12", "M", "2013-07-01", None)],
]


def _frames(spark, deliveries, table):
    return [spark.createDataFrame(rows, schemas.bronze_schema(table)) for rows in deliveries]


def _no_stamp(df):
    return normalise(df.drop("dwh_create_date").collect())


def test_customer_upsert(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i1_")
    parts = _frames(spark, CUSTOMER_DELIVERIES, "crm_cust_info")
    seen = None
    for i, part in enumerate(parts):
        seen = part if seen is None else seen.unionByName(part)
        got = incremental.upsert_customers(wh, part, f"d{i}", dt.datetime(2025, 1, 1 + i))
        assert _no_stamp(got) == _no_stamp(silver.silver_customers(seen))
        before = sorted(tuple(r) for r in got.collect())
        again = incremental.upsert_customers(wh, part, f"d{i}", dt.datetime(2025, 2, 1))
        assert sorted(tuple(r) for r in again.collect()) == before
    stamps = {(r.cst_id, r.cst_create_date): r.dwh_create_date for r in got.collect()}
    assert stamps[(2, dt.date(2016, 6, 1))] == dt.datetime(2025, 1, 3)
    assert stamps[(1, dt.date(2015, 1, 1))] == dt.datetime(2025, 1, 1)


def test_product_history_merge(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i2_")
    parts = _frames(spark, PRODUCT_DELIVERIES, "crm_prd_info")
    seen = None
    for i, part in enumerate(parts):
        seen = part if seen is None else seen.unionByName(part)
        got = incremental.merge_products(wh, part, f"d{i}")
        assert _no_stamp(got) == _no_stamp(silver.silver_products(seen))
        again = incremental.merge_products(wh, part, f"d{i}")
        assert _no_stamp(again) == _no_stamp(got)
    ends = {r.prd_id: r.prd_end_dt for r in got.collect()}
    assert ends == {0: dt.date(2011, 6, 30), 1: dt.date(2012, 6, 30), 2: dt.date(2013, 6, 30), 3: None, 5: None}


def test_type2_history_round_trip(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i3_")
    schema = "customer_id int, country string, marital_status string"
    snaps = [
        (dt.date(2025, 1, 1), [(1, "DE", "Single"), (2, "USA", "Married")]),
        (dt.date(2025, 2, 1), [(1, "FR", "Single"), (2, "USA", "Married"), (3, None, "n/a"), (3, "UK", "n/a")]),
        (dt.date(2025, 3, 1), [(1, "FR", "Married"), (3, None, "n/a")]),
    ]
    tracked = ["country", "marital_status"]
    hist = None
    for day, rows in snaps:
        hist = incremental.record_dimension_history(wh, spark.createDataFrame(rows, schema), "customer_id",
                                                    tracked, day, table="h")
    hist = incremental.record_dimension_history(wh, spark.createDataFrame(snaps[2][1], schema), "customer_id",
                                                tracked, snaps[2][0], table="h")
    for day, rows in snaps:
        valid = incremental.versions_valid_on(hist, day).select("customer_id", *tracked)
        want = incremental.one_row_per_key(spark.createDataFrame(rows, schema), "customer_id", tracked)
        if day == snaps[2][0]:  # customer 2 is absent from the last load and keeps its version
            want = want.unionByName(spark.createDataFrame([(2, "USA", "Married")], schema))
        assert normalise(valid.collect()) == normalise(want.collect())
    one = sorted((r.version, r.valid_from, r.valid_to, r.is_current) for r in hist.where(F.col("customer_id") == 1).collect())
    assert one == [(1, dt.date(2025, 1, 1), dt.date(2025, 1, 31), False),
                   (2, dt.date(2025, 2, 1), dt.date(2025, 2, 28), False),
                   (3, dt.date(2025, 3, 1), None, True)]


def test_merges_into_a_loaded_warehouse(spark, scratch, sf_small):
    """A merge adds to what was loaded, and a later full load replaces what was merged."""
    from strata.plans import warehouse as wp
    from strata.sources import read_raw_table, write_extract
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i4_")
    for table in schemas.TABLE_ORDER:
        write_extract(read_raw_table(spark, sf_small, table), wp.extract_path(scratch, table))
    new = {"crm_cust_info": ("99999999", "CU999999999", "New", "One", "S", "F", "2016-01-01"),
           "crm_prd_info": ("99999999", "AA-BB-NEW", "new", "1", "M", "2015-01-01", None)}
    merge = {"crm_cust_info": incremental.upsert_customers, "crm_prd_info": incremental.merge_products}
    wp.load_bronze(spark, scratch, wh)
    for _ in range(2):
        wp.load_silver(spark, wh)
        for table, row in new.items():
            before = wh.read("silver", table).count()
            delivery = spark.createDataFrame([row], schemas.bronze_schema(table))
            for _ in range(2):
                merged = merge[table](wh, delivery, "d1")
                assert merged.count() == before + 1
            assert wh.spark.sql(f"SHOW CREATE TABLE {wh.name('silver', table)}").first()[0].count("VARCHAR(50)") > 0


def test_an_older_snapshot_is_refused(spark, scratch):
    import pytest
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i5_")
    snapshot = spark.createDataFrame([(1, "DE")], "customer_id int, country string")
    incremental.record_dimension_history(wh, snapshot, "customer_id", ["country"], dt.date(2025, 2, 1))
    with pytest.raises(ValueError):
        incremental.record_dimension_history(wh, snapshot, "customer_id", ["country"], dt.date(2025, 1, 1))


def test_a_merge_rewrites_only_the_partitions_of_its_keys(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i6_")
    rows = [(str(n), f"CU{n}", "A", "B", "S", "F", "2015-01-01") for n in range(300)]
    frame = lambda found: spark.createDataFrame(found, schemas.bronze_schema("crm_cust_info"))
    incremental.upsert_customers(wh, frame(rows), "first")
    tables = [wh.read("silver", t) for t in ("crm_cust_info", "crm_cust_info_records")]
    before = [set(t.inputFiles()) for t in tables]
    assert all(len(files) >= 16 for files in before)
    changed = [("7", "CU7", "New", "B", "S", "F", "2016-01-01"), ("07", "CU7", "Padded", "B", "S", "F", "2016-01-01")]
    merged = incremental.upsert_customers(wh, frame(changed), "second")
    assert _no_stamp(merged) == _no_stamp(silver.silver_customers(frame(rows + changed)))
    for old, table in zip(before, ("crm_cust_info", "crm_cust_info_records")):
        new = set(wh.read("silver", table).inputFiles())
        assert len(old - new) == len(new - old) == 1


def test_merges_start_from_the_rows_that_were_cleansed(spark, scratch):
    """A raw table that was reloaded since, but not cleansed, stays out of a merge."""
    from strata.plans import warehouse as wp
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="i7_")
    frame = lambda found: spark.createDataFrame(found, schemas.bronze_schema("crm_cust_info"))
    ddl = wp.bronze_table_ddl("crm_cust_info")
    wh.create_layers()
    wh.write_version(frame(CUSTOMER_DELIVERIES[0]), "bronze", "crm_cust_info", ddl)
    wp.store_cleansed(wh, "crm_cust_info", silver.silver_customers(wh.read("bronze", "crm_cust_info")))
    wh.write_version(frame([("9", "CU9", "Later", "B", "S", "F", "2015-01-01")]), "bronze", "crm_cust_info", ddl)
    merged = incremental.upsert_customers(wh, frame(CUSTOMER_DELIVERIES[1]), "next")
    assert _no_stamp(merged) == _no_stamp(silver.silver_customers(frame(CUSTOMER_DELIVERIES[0] + CUSTOMER_DELIVERIES[1])))
