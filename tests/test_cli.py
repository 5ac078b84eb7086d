"""The command line runs jobs and loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.__main__ import main
from strata.plans import warehouse
from strata.sources import read_raw_table, write_extract
from strata.sources.warehouse import Warehouse


def test_job_command_writes_result(spark, sf_small, scratch):
    out = os.path.join(scratch, "out")
    assert main(["job", "revenue_by_country_category", "--source", sf_small, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["country", "category", "total_sales", "total_quantity", "line_count"]
    assert back.count() > 0


def test_reset_then_load_one_layer(spark, sf_small, scratch):
    for table, file in warehouse.SOURCE_FILES.items():
        write_extract(read_raw_table(spark, sf_small, table), os.path.join(scratch, "extracts", file))
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"), prefix="cli_")
    wh.create_layers()
    wh.write_version(spark.range(3), "silver", "stray")
    args = ["refresh", "--warehouse", wh.root, "--prefix", "cli_"]
    assert main([*args, "--reset", "--source-folders", "--layer", "bronze", "--extracts", os.path.join(scratch, "extracts")]) == 0
    filled = {(r.layer, r.table_name): r.filled_rows for r in warehouse.describe_layers(wh).where("position = 1").collect()}
    assert len(filled) == 12 and ("silver", "stray") not in filled
    assert filled["bronze", "crm_sales_details"] > 0 == filled["silver", "crm_sales_details"]
    assert main([*args, "--layer", "silver"]) == 0
    stamped = wh.read("silver", "crm_sales_details").agg({"dwh_create_date": "max"}).first()[0]
    assert stamped.date() >= dt.date.today() - dt.timedelta(days=1)


def test_reset_spares_tables_that_own_their_files(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"), prefix="kept_")
    wh.create_layers()
    spark.range(3).write.saveAsTable(wh.name("gold", "owned"))
    with pytest.raises(ValueError, match="owned"):
        warehouse.reset_layers(wh)
    assert wh.read("gold", "owned").count() == 3
