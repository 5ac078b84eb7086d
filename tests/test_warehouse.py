"""Loads through the layered warehouse, on small made-up extracts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import warehouse as wp
from strata.sources import ingest_csv, write_extract
from strata.sources.warehouse import Warehouse
from tests.compare import normalise

# Made-up raw rows with padding, quotes, blanks and NULLs.
CUSTOMERS = [
    ("11000", "CU000011000", " Ann ", "Lee", "S", "F", "2011-01-01"),
    ("011000", "CU000011000", "Ann", "Lee", "M", None, "2012-01-01"),
    ("11001", "CU000011001", 'Bo "Bob"', "Ng ", " m", "Male", None),
    (None, "CU000011002", "Cy", "Oh", "X", "", "2013-03-03"),
    ("11003", None, None, None, None, None, "2014-04-04"),
]
PRODUCTS = [
    ("1", "CO-RF-FR-R92B-58", "Frame 58 ", "1200", "R ", "2011-07-01", "2007-01-01"),
    ("2", "CO-RF-FR-R92B-58", "Frame 58", None, "r", "2012-07-01", None),
    ("3", "AC-HE-HL-U509", "Helmet", "12.5", None, "2013-07-01", ""),
]
SALES = [
    ("SO1", "FR-R92B-58", "11000", "20110105", "20110112", "20110117", "2400", "2", "1200"),
    ("SO1", "FR-R92B-58", "11000", "20110105", "20110112", "20110117", "2400", "2", "1200"),
    ("SO2", "hl-u509 ", " 11001", "0", "20110230", "20110301 ", "n/a", "1", ""),
    ("SO3", None, None, None, None, None, None, None, None),
]
ERP_CUSTOMERS = [("NASCU000011000", "1970-05-05", " female "), ("CU000011001", "2099-01-01", "M"), (None, "junk", None)]
LOCATIONS = [("CU-000011000", " de "), ("CU-000011001", "Japan"), ("CU000011009", None)]
CATEGORIES = [("CO_RF", "Components", " Road Frames", "Yes"), ("AC_HE", "Accessories", "Helmets", None),
              ("CO_RF", "Components", " Road Frames", "Yes")]

RAW = {"crm_cust_info": CUSTOMERS, "crm_prd_info": PRODUCTS, "crm_sales_details": SALES,
       "erp_cust_az12": ERP_CUSTOMERS, "erp_loc_a101": LOCATIONS, "erp_px_cat_g1v2": CATEGORIES}


def raw_frames(spark):
    return {t: spark.createDataFrame(rows, schemas.bronze_schema(t)) for t, rows in RAW.items()}


@pytest.fixture()
def extracts(spark, scratch):
    folder = os.path.join(scratch, "extracts")
    for t, df in raw_frames(spark).items():
        write_extract(df, wp.extract_path(folder, t))
    return folder


def test_csv_round_trip_keeps_padding_and_quotes(spark, extracts):
    for t, rows in RAW.items():
        back = ingest_csv(spark, wp.extract_path(extracts, t), t).collect()
        want = [tuple(None if v == "" else v for v in r) for r in rows]
        assert normalise(back) == normalise(want), t


def test_wrong_field_count_fails(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("id,cat,subcat,maintenance\nAA_BB,x,y,Yes\nCC_DD,x,y,Yes,extra\n")
    with pytest.raises(Exception):
        ingest_csv(spark, path, "erp_px_cat_g1v2").collect()


def test_malformed_lines_are_set_aside(spark, extracts, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t8_")
    table = "erp_px_cat_g1v2"
    good = [("AA_BB", " x", None, "Yes"), ("CC_DD", None, None, None), (None, "id", "cat", "x"), ("EE_FF", "y", "z", "No")]
    text = {"a.csv": ["id,cat,subcat,maintenance", "AA_BB, x,,Yes", "", "CC_DD,,,"],
            "b.csv": ["id,cat,subcat,maintenance", "short,x ", ",id,cat,x", "EE_FF,y,z,No"]}
    folder = wp.extract_path(extracts, table, {table: "lines"})
    os.mkdir(folder)
    for name, lines in text.items():
        with open(os.path.join(folder, name), "w") as file:
            file.write("\n".join(lines) + "\n")
    load = lambda share: wp.load_bronze(spark, extracts, wh, files={table: "lines"}, most_malformed=share)
    aside = lambda: sorted((r.table_name, os.path.basename(r.file), r.line, r.field_count) for r in wh.read("audit", "malformed_lines").collect())
    bad = [(table, "a.csv", "", 1), (table, "b.csv", "short,x ", 2)]
    for _ in range(2):  # a rerun leaves the same rows
        assert load(0.4).steps[5].rows == 4
        assert normalise(wh.read("bronze", table).collect()) == normalise(good) and aside() == bad
    assert normalise(wh.read("bronze", "crm_sales_details").collect()) == normalise(
        [tuple(None if v == "" else v for v in r) for r in SALES])
    with open(os.path.join(folder, "b.csv"), "a") as file:
        file.write("more,\n")
    with pytest.raises(wp.LoadFailed, match="3 of 7 lines"):
        load(0.4)
    assert normalise(wh.read("bronze", table).collect()) == normalise(good) and len(aside()) == 3
    assert load(0.5).steps[5].rows == 4


def test_loads_views_and_rerun(spark, extracts, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t1_")
    bronze = wp.load_bronze(spark, extracts, wh)
    assert [(s.table_name, s.rows) for s in bronze.steps if s.table_name] == [
        (t, len(RAW[t])) for t in schemas.TABLE_ORDER]
    assert bronze.steps[-1].table_name is None and bronze.steps[-1].rows == sum(len(r) for r in RAW.values())
    started = dt.datetime.now()
    silver_report = wp.load_silver(spark, wh)
    assert all(s.status == "ok" for s in silver_report.steps)
    customers = wh.read("silver", "crm_cust_info").collect()
    assert sorted(r.cst_id for r in customers) == [11000, 11000, 11001, 11003]
    assert all(started <= r.dwh_create_date <= dt.datetime.now() for r in customers)
    views = {r.view_name: r.rows for r in wp.publish_gold_views(spark, wh).collect()}
    # SO1's two lines each meet two product rows (category id delivered twice)
    # and two customers (ids '11000' and '011000'): 8 facts; SO2 and SO3 add one each.
    assert views["fact_sales"] == 10
    first = sorted(tuple(r) for r in wh.read("silver", "crm_sales_details").drop("dwh_create_date").collect())
    # A second load of the same extracts leaves the same contents.
    wp.load_bronze(spark, extracts, wh)
    wp.load_silver(spark, wh)
    again = sorted(tuple(r) for r in wh.read("silver", "crm_sales_details").drop("dwh_create_date").collect())
    assert first == again
    assert wh.read("gold", "fact_sales").count() == 10


def test_views_follow_new_silver_data(spark, extracts, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t2_")
    wp.load_bronze(spark, extracts, wh)
    wp.load_silver(spark, wh)
    wp.publish_gold_views(spark, wh)
    assert wh.read("gold", "dim_products").count() == 3  # one open frame, doubled by its category, and the helmet
    more = os.path.join(scratch, "more")
    frames = raw_frames(spark)
    frames["crm_prd_info"] = frames["crm_prd_info"].unionByName(spark.createDataFrame(
        [("4", "AC-HE-HL-U510", "Helmet 2", "5", "M", "2014-07-01", None)], schemas.bronze_schema("crm_prd_info")))
    for t, df in frames.items():
        write_extract(df, wp.extract_path(more, t))
    wp.load_bronze(spark, more, wh)
    wp.load_silver(spark, wh)
    assert wh.read("gold", "dim_products").count() == 4


def test_failed_table_is_reported_and_rerun_recovers(spark, extracts, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t3_")
    bad = os.path.join(scratch, "bad")
    frames = raw_frames(spark)
    frames["crm_prd_info"] = frames["crm_prd_info"].withColumn(
        "prd_start_dt", F.when(F.col("prd_id") == "3", F.lit("2013/07/01")).otherwise(F.col("prd_start_dt")))
    for t, df in frames.items():
        write_extract(df, wp.extract_path(bad, t))
    findings = wp.validate_bronze_types(frames).collect()
    assert [(r.table_name, r.column_name, r.value, r.rule, r.occurrences) for r in findings] == [
        ("crm_prd_info", "prd_start_dt", "2013/07/01", "date", 1)]
    with pytest.raises(wp.LoadFailed):
        wp.refresh_warehouse(spark, bad, wh, run_id="first")
    log = wh.read("audit", "load_report").where(F.col("run_id") == "first").collect()
    failed = [r for r in log if r.status == "failed"]
    assert [(r.layer, r.table_name) for r in failed] == [("silver", "crm_prd_info"), ("silver", None)]
    assert "prd_start_dt" in failed[0].error
    out = {(r.layer, r.table_name): r.rows for r in wp.refresh_warehouse(spark, extracts, wh, run_id="second").collect()}
    assert out[("silver", "crm_prd_info")] == 3 and out[("bronze", "crm_sales_details")] == 4
    assert out[("gold", "fact_sales")] == 10
    suite = {r.check_name: r.violations for r in wh.read("audit", "quality_suite_silver").collect()}
    assert suite["check_customer_id_keys"] == 1 and len(suite) == 14


def _contents(wh):
    return {t: normalise(wh.read("silver", t).collect()) for t in schemas.TABLE_ORDER}


def test_a_set_of_tables_is_published_as_a_whole(spark, extracts, scratch):
    """A load that stops at its third table leaves all six as they were."""
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t6_")
    wp.load_bronze(spark, extracts, wh)
    wp.load_silver(spark, wh)
    wp.publish_gold_views(spark, wh)
    before = _contents(wh)
    frames = raw_frames(spark)
    frames["crm_sales_details"] = frames["crm_sales_details"].withColumn("sls_ord_num", F.lit("S" * 51))  # too long
    changed = os.path.join(scratch, "changed")
    for t, df in frames.items():
        write_extract(df.unionByName(df), wp.extract_path(changed, t))
    wp.load_bronze(spark, changed, wh)
    with pytest.raises(wp.LoadFailed) as failed:
        wp.load_silver(spark, wh, together=True)
    assert [(s.table_name, s.status) for s in failed.value.report.steps] == [
        ("crm_cust_info", wp.WITHHELD), ("crm_prd_info", wp.WITHHELD), ("crm_sales_details", "failed"), (None, "failed")]
    assert _contents(wh) == before and wh.read("gold", "fact_sales").count() == 10
    with pytest.raises(wp.LoadFailed):  # one by one, the first two get their new rows
        wp.load_silver(spark, wh)
    after = _contents(wh)
    assert [t for t in schemas.TABLE_ORDER if after[t] != before[t]] == ["crm_cust_info", "crm_prd_info"]


def test_an_interrupted_switch_is_finished_by_the_next_load(spark, extracts, scratch, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t7_")
    wh.create_layers()
    old, new = (spark.createDataFrame([(n,)], "a int") for n in (1, 2))
    for table in ("one", "two"):
        wh.write_version(old, "silver", table)
    versions = [wh.new_version(new, "silver", table) for table in ("one", "two")]
    switch = Warehouse._switch

    def stop_after_the_first(self, found):
        found = list(found)
        switch(self, found[:1])
        if len(found) > 1:
            raise KeyboardInterrupt

    monkeypatch.setattr(Warehouse, "_switch", stop_after_the_first)
    with pytest.raises(KeyboardInterrupt):
        wh.publish(versions)
    monkeypatch.undo()
    assert [wh.read("silver", t).first()[0] for t in ("one", "two")] == [2, 1]
    for _ in range(2):
        wh.create_layers()
        assert [wh.read("silver", t).first()[0] for t in ("one", "two")] == [2, 2]
    wh.write_version(old, "silver", "two")
    wh.create_layers()
    assert wh.read("silver", "two").first()[0] == 1


def test_validation_blocks_load(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t4_")
    folder = os.path.join(scratch, "ex")
    frames = raw_frames(spark)
    long_name = "x" * 51
    frames["crm_cust_info"] = frames["crm_cust_info"].unionByName(spark.createDataFrame(
        [("12a", "CU1", long_name, None, None, None, "2010-02-30")], schemas.bronze_schema("crm_cust_info")))
    rules = {(r.column_name, r.rule) for r in wp.validate_bronze_types(frames).collect()}
    assert rules == {("cst_id", "int"), ("cst_firstname", "length"), ("cst_create_date", "date")}
    for t, df in frames.items():
        write_extract(df, wp.extract_path(folder, t))
    wp.load_bronze(spark, folder, wh)
    with pytest.raises(wp.LoadFailed):
        wp.load_silver(spark, wh, validate=True)


def test_preview_long_form(spark):
    frames = raw_frames(spark)
    long = wp.preview(frames, n=2).collect()
    per_table = {}
    for r in long:
        per_table.setdefault(r.table_name, set()).add(r.row_no)
    assert per_table == {t: {1, 2} for t in RAW}
    assert len([r for r in long if r.table_name == "crm_sales_details"]) == 2 * 9


def test_long_text_fails_the_cleansed_load(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t5_")
    folder = os.path.join(scratch, "ex")
    frames = raw_frames(spark)
    frames["crm_cust_info"] = frames["crm_cust_info"].unionByName(spark.createDataFrame(
        [("12000", "CU1", "y" * 51, None, None, None, "2010-02-03")], schemas.bronze_schema("crm_cust_info")))
    for t, df in frames.items():
        write_extract(df, wp.extract_path(folder, t))
    wp.load_bronze(spark, folder, wh)
    with pytest.raises(wp.LoadFailed) as failed:
        wp.load_silver(spark, wh)
    steps = failed.value.report.steps
    assert (steps[0].table_name, steps[0].status) == ("crm_cust_info", "failed")
    assert wh.read("silver", "crm_cust_info").schema["cst_firstname"].dataType.simpleString() == "string"


def test_refresh_command(spark, extracts, scratch):
    from strata.__main__ import main

    root = os.path.join(scratch, "cli_wh")
    assert main(["refresh", "--extracts", extracts, "--warehouse", root, "--prefix", "cli_"]) == 0
    wh = Warehouse(spark, root, prefix="cli_")
    assert wh.read("gold", "fact_sales").count() == 10
    assert wh.read("audit", "quality_suite_gold").count() == 3


def test_a_failing_check_does_not_stop_the_others(spark, scratch):
    from strata.plans import checks
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="t9_")
    wh.create_layers()
    results = {"broken": spark.range(1).selectExpr("raise_error('no such day') AS x"),
               "clean": spark.range(0), "dirty": spark.range(3)}
    found = {r.check_name: (r.violations, r.passed) for r in checks.run_suite(wh, results, "suite").collect()}
    assert found == {"broken": (None, False), "clean": (0, True), "dirty": (3, False)}
    assert "no such day" in wh.read("audit", "suite__errors").first()["error"]


def test_stored_files_are_small(spark, scratch):
    """Extracts and tables are compressed well: the text of a million characters takes less than a tenth."""
    rows = spark.range(20_000, numPartitions=1).selectExpr("concat('AA_', id % 7) id", "repeat('Bikes', 5) cat", "repeat('Roads', 5) subcat", "'Yes' maintenance")
    write_extract(rows, os.path.join(scratch, "extract"))
    files = [f for f in os.listdir(os.path.join(scratch, "extract")) if f.startswith("part-")]
    assert sum(os.path.getsize(os.path.join(scratch, "extract", f)) for f in files) < 100_000
    assert ingest_csv(spark, os.path.join(scratch, "extract"), "erp_px_cat_g1v2").exceptAll(rows).isEmpty()
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"), prefix="small_")
    wh.create_layers()
    wh.write_version(rows, "silver", "texts")
    stored = [os.path.join(d, f) for d, _, names in os.walk(os.path.join(scratch, "warehouse")) for f in names if f.endswith(".parquet")]
    assert stored and all(f.endswith(".zstd.parquet") or ".zstd." in f for f in stored)


def test_silver_suite_cleanses_each_table_once(spark, scratch, monkeypatch):
    """Checks read stored tables; one that can't be cleansed only fails its own checks."""
    from strata import jobs
    from strata.plans import checks

    rows = {t: [tuple("1" for _ in columns)] for t, columns in schemas.BRONZE_COLUMNS.items()}
    rows["crm_cust_info"] = [("1", "K1", "Ann", "Lee", "S", "F", "2020-01-01")]
    for t in schemas.TABLE_ORDER:  # the products' start date is no date
        spark.createDataFrame(rows[t], schemas.bronze_schema(t)).write.parquet(f"{scratch}/raw/{t}.parquet")
    seen, all_checks = {}, checks.silver_layer_checks
    monkeypatch.setattr(checks, "silver_layer_checks", lambda raw, cleansed, as_of: seen.update(cleansed) or all_checks(raw, cleansed, as_of))
    found = {r.check_name: r.violations for r in jobs.quality_suite_silver(spark, f"{scratch}/raw", f"{scratch}/warehouse").collect()}
    assert [t for t, df in seen.items() if any(f"{scratch}/raw" in file for file in df.inputFiles())] == ["crm_prd_info"]
    assert len(found) == 14 and found["check_product_date_order"] is None and found["check_product_cost"] == found["check_customer_id_keys"] == 0
