"""Plan shape: no Python in the hot path, filters and columns reach the scan,
and surrogate keys never funnel the full table through one task."""

from __future__ import annotations

import os

from strata import jobs
from strata.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ["silver_sales", "silver_customers", "fact_sales", "sales_star_flat", "customer_report",
                 "check_sales_consistency", "product_pairs_in_orders"]:
        plan = _plan(getattr(jobs, name)(spark, d))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_scan_reads_only_needed_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.check_sales_unknown_customer(spark, d))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "crm_sales_details" in line]
    assert scans and all("sls_price" not in s for s in scans)


def test_single_partition_exchange_only_over_bucket_sizes(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ["dim_customers", "dim_products"]:
        plan = getattr(jobs, name)(spark, d)._jdf.queryExecution().executedPlan().toString()
        lines = plan.splitlines()
        found = [i for i, line in enumerate(lines) if "SinglePartition" in line]
        assert found, name
        for i in found:
            # the only single-partition exchange feeds the running sum over per-bucket row counts
            assert any("HashAggregate" in x for x in lines[i + 1:i + 3]), name


def test_subtotals_do_not_multiply_lines(spark):
    star = spark.sql("SELECT 'A' order_number, id customer_key, DATE'2013-01-01' order_date, 'DE' country, 'Bikes' category, 5 sales_amount, 1 quantity FROM range(3)")
    totals = reports.aggregated_sales(star)
    assert "Expand" not in _plan(totals)
    assert {(r.total_sales, r.line_count, r.order_count, r.customer_count) for r in totals.collect()} == {(15, 3, 1, 3)} and totals.count() == 8
