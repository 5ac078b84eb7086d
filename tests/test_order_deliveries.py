"""Order deliveries applied to a stored sales table, on lines that the tests make up."""

from __future__ import annotations

import datetime as dt
import os

from strata import schemas
from strata.plans import order_deliveries, warehouse as wp
from strata.plans.silver import silver_sales
from strata.sources.warehouse import Warehouse
from tests.compare import normalise

DAYS = [dt.date(2015, m, 1) for m in (1, 2, 3)]


def _line(order, amount="10"):
    return (order, "P1", "1", "20150105", "20150112", "20150117", amount, "1", amount)


def _delivery(spark, *lines):
    ddl = wp.bronze_table_ddl("crm_sales_details") + ", load_date date"
    return spark.createDataFrame([(*_line(order, amount), day) for order, amount, day in lines], ddl)


def _orders(table):
    return sorted((r.sls_ord_num, r.sls_sales, r.first_load, r.last_load) for r in table.collect())


def test_orders_are_replaced_when_they_come_again(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="o1_")
    first = _delivery(spark, ("SO1", "10", DAYS[0]), ("SO1", "10", DAYS[0]), ("SO2", "20", DAYS[0]), (None, "5", DAYS[0]))
    second = _delivery(spark, ("so1 ", "11", DAYS[1]), ("SO3", "30", DAYS[1]))
    other = _delivery(spark, ("SO4", "40", DAYS[2]))
    order_deliveries.load_order_deliveries(wh, first)
    order_deliveries.load_order_deliveries(wh, other)
    untouched = set(wh.read("silver", "crm_sales_details").where("last_load = '2015-03-01'").inputFiles())
    order_deliveries.load_order_deliveries(wh, second)
    want = [("SO2", 20, DAYS[0], DAYS[0]), ("SO3", 30, DAYS[1], DAYS[1]), ("SO4", 40, DAYS[2], DAYS[2]), ("so1 ", 11, DAYS[0], DAYS[1])]
    table = wh.read("silver", "crm_sales_details")
    assert _orders(table) == want and untouched < set(table.inputFiles())
    before = normalise(table.collect())
    for delivery in (first, second, other):  # repeated deliveries, old ones too, change nothing
        assert normalise(order_deliveries.load_order_deliveries(wh, delivery).collect()) == before
    # An order found in an older delivery was first seen then.
    late = order_deliveries.load_order_deliveries(wh, _delivery(spark, ("SO4", "39", DAYS[1])))
    assert _orders(late)[2] == ("SO4", 40, DAYS[1], DAYS[2]) and late.count() == 4


def test_several_deliveries_at_once_after_a_full_load(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), prefix="o2_")
    wh.create_layers()
    loaded = spark.createDataFrame([_line("SO1"), _line("SO9")], schemas.bronze_schema("crm_sales_details"))
    wp.store_cleansed(wh, "crm_sales_details", silver_sales(loaded, dt.datetime(2015, 1, 15)))
    both = _delivery(spark, ("SO1", "12", DAYS[1]), ("SO1", "13", DAYS[2]), ("SO2", "20", DAYS[1]))
    day = dt.date(2015, 1, 15)
    want = [("SO1", 13, day, DAYS[2]), ("SO2", 20, DAYS[1], DAYS[1]), ("SO9", 10, day, day)]
    for _ in range(2):
        assert _orders(order_deliveries.load_order_deliveries(wh, both)) == want
