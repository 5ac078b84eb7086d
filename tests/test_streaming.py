"""Streaming jobs over made-up order-line files, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os

from strata import schemas
from strata.plans import warehouse as wp
from strata.plans.silver import silver_sales
from strata.sources import write_extract
from strata.sources.warehouse import Warehouse
from strata.streaming import daily_revenue, start_daily_revenue, start_sales_ingest
from tests.compare import normalise

BATCHES = [
    [("SO1", "P1", "1", "20130105", "20130112", "20130117", "10", "1", "10"),
     ("SO1", "P1", "1", "20130105", "20130112", "20130117", "10", "1", "10")],
    [("SO2", "P2", " 2", "20130106", "0", "20130118 ", "n/a", "2", "5")],
    # a late line for a day already seen, and a line without a usable date
    [("SO3", "P1", "3", "20130105", "20130112", "20130117", "30", "3", ""),
     ("SO4", "P3", None, "2013010", None, None, None, None, None)],
]


def _run(spark, scratch, start):
    files, progress = os.path.join(scratch, "in", "*"), os.path.join(scratch, "ckpt")
    for i in range(len(BATCHES) + 1):
        if i < len(BATCHES):  # the last restart finds no new files and changes nothing
            write_extract(spark.createDataFrame(BATCHES[i], schemas.bronze_schema("crm_sales_details")).coalesce(1),
                          os.path.join(scratch, "in", f"d{i}"))
        q = start(files, progress)
        q.awaitTermination()
        q.stop()


def _all_rows(spark):
    rows = [r for b in BATCHES for r in b]
    return spark.createDataFrame(rows, schemas.bronze_schema("crm_sales_details"))


def test_ingest_appends_each_row_once(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"), prefix="streamed_")
    wh.create_layers()
    loaded = silver_sales(_all_rows(spark).limit(1))
    for table in schemas.TABLE_ORDER:
        wh.bind_table("silver", table, schemas.silver_table_ddl(table))
    wh.write_version(loaded, "silver", "crm_sales_details", schemas.silver_table_ddl("crm_sales_details"))
    wp.publish_gold_views(spark, wh)
    _run(spark, scratch, lambda files, progress: start_sales_ingest(wh, files, progress))
    got, want = wh.read("silver", "crm_sales_details"), silver_sales(_all_rows(spark)).unionByName(loaded)
    assert wh.read("gold", "fact_sales").count() == want.count() == 6
    cols = [c for c in want.columns if c != "dwh_create_date"]
    assert normalise(got.select(cols).collect()) == normalise(want.select(cols).collect())
    assert got.where("dwh_create_date IS NULL").count() == 0


def test_streamed_lines_outlast_a_full_load_and_a_replay(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"), prefix="kept_")
    wh.create_layers()
    for table in schemas.TABLE_ORDER:
        wh.bind_table("bronze", table, wp.bronze_table_ddl(table))
    start = lambda files, progress: start_sales_ingest(wh, files, progress)
    _run(spark, scratch, start)
    wp.load_silver(spark, wh)
    wp.publish_gold_views(spark, wh)
    lines = sum(map(len, BATCHES))
    assert wh.read("silver", "crm_sales_details").count() == wh.read("gold", "fact_sales").count() == lines
    report = wh.read("audit", "load_report").where("run_id LIKE 'stream-%'").collect()
    assert sorted(r.rows for r in report) == sorted(map(len, BATCHES)) and all(r.status == "ok" for r in report)
    # The last batch runs again, as after a failure just before its commit.
    for mark in (f"{len(BATCHES) - 1}", f".{len(BATCHES) - 1}.crc"):
        os.remove(os.path.join(scratch, "ckpt", "commits", mark))
    query = start(os.path.join(scratch, "in", "*"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    assert wh.read("silver", "crm_sales_details").count() == wh.read("bronze", "crm_sales_details").count() == lines


def test_daily_revenue_updates_past_days(spark, scratch):
    table = os.path.join(scratch, "table")
    _run(spark, scratch, lambda files, progress: start_daily_revenue(spark, files, table, progress))
    got = {r.order_date: (r.total_sales, r.total_quantity, r.line_count) for r in spark.read.parquet(table).collect()}
    # SO2 sells "n/a": junk text is not an empty value, so it is not restated and stays NULL
    assert got == {dt.date(2013, 1, 5): (50, 5, 3), dt.date(2013, 1, 6): (None, 2, 1)}
    batch = {r.order_date: r.line_count for r in daily_revenue(silver_sales(_all_rows(spark))).collect()}
    assert batch == {d: v[2] for d, v in got.items()}
