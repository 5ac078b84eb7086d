"""Erasing customers and finding those entered twice; all people here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from strata import schemas
from strata.plans import warehouse as wp
from strata.plans.erasure import erase_customers
from strata.sources.warehouse import Warehouse

RAW = {
    "crm_cust_info": [("100", "AW100", "Ann", "Lee", "S", "F", "2020-01-01"), ("7", "aw100 ", "Anne", "Lee", "S", "F", "2020-01-02"),
                      ("8", "AW8", "Bo", "Ray", "M", "M", "2020-01-01"), (None, None, "No", "One", None, None, None)],
    "crm_prd_info": [("1", "AC-HE-HL-1", "Helmet", "5", "S", "2011-07-01", None)],
    "crm_sales_details": [("SO1", "HL-1", "100", "20200105", "20200106", "20200107", "10", "1", "10"),
                          ("SO2", "HL-1", "8", "20200105", "20200106", "20200107", "10", "1", "10"),
                          ("SO3", "HL-1", None, "20200105", "20200106", "20200107", "10", "1", "10")],
    "erp_cust_az12": [("NASaw100", "1980-01-01", "F"), ("AW8", "1981-01-01", "M"), (None, None, None)],
    "erp_loc_a101": [("AW-100", "Germany"), ("AW-8", "USA")],
    "erp_px_cat_g1v2": [("AC_HE", "Accessories", "Helmets", "Yes")],
}
DAY = dt.date(2025, 1, 1)


def test_erased_customers_leave_every_layer(spark, scratch):
    wh = Warehouse(spark, scratch, prefix=f"erase_{uuid.uuid4().hex[:8]}_")
    wh.create_layers()
    for table, rows in RAW.items():
        wh.write_version(spark.createDataFrame(rows, schemas.bronze_schema(table)), "bronze", table, wp.bronze_table_ddl(table))
    wp.load_silver(spark, wh, DAY, dt.datetime(2025, 1, 1))
    wp.publish_gold_views(spark, wh)
    requests = spark.createDataFrame([(100,), (100,), (555,), (None,)], "customer_id int")
    changed = {(r["layer"], r["table_name"]): (r["rows_removed"], r["rows_unlinked"]) for r in erase_customers(wh, requests, DAY).collect()}
    expected = {"crm_cust_info": (2, 0), "crm_sales_details": (0, 1), "erp_cust_az12": (1, 0), "erp_loc_a101": (1, 0)}
    assert changed == {(layer, t): expected.get(t, (0, 0)) for layer in ("bronze", "silver") for t in schemas.TABLE_ORDER}
    for layer in ("bronze", "silver", "gold", "audit"):
        for entry in spark.catalog.listTables(wh.database(layer)):
            rows = [str(v).strip().upper().replace("-", "") for r in wh.read(layer, entry.name).collect() for v in r]
            assert not {"100", "AW100", "NASAW100"} & set(rows), entry.name
    assert wh.read("gold", "fact_sales").count() == 3
    assert erase_customers(wh, requests, DAY).agg(F.sum("rows_removed") + F.sum("rows_unlinked")).first()[0] == 0
