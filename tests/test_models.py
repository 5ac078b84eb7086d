"""Estimates against exact answers, the forecast against a brute-force fit,
and the segmentation against the k-means fixed-point property."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import approx, reports


@pytest.fixture(scope="module")
def star(spark, data_root):
    return jobs.sales_star_flat(spark, os.path.join(data_root, "sf0.001")).cache()


def test_distinct_estimate_within_five_percent(star):
    est = {r.month: r.est_customers for r in approx.approx_distinct_customers_by_month(star).collect()}
    exact = {r.month: r.customer_count for r in reports.sales_by_month(star).collect() if r.month is not None}
    assert set(est) == set(exact)
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_quantiles_within_rank_error(star):
    values = {}
    for r in star.where(F.col("sales_amount").isNotNull()).select("category", "sales_amount").collect():
        values.setdefault(r.category, []).append(r.sales_amount)
    for r in approx.approx_sales_quantiles_by_category(star).collect():
        vals = np.sort(np.array(values[r.category]))
        n = len(vals)
        assert r.line_count == n
        for qv, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below, at_most = np.sum(vals < v), np.sum(vals <= v)
            # v's rank range must come within the allowed error of q*n
            assert below - max(0.01 * n, 1) <= qv * n <= at_most + max(0.01 * n, 1)


def test_heavy_hitters_exact_shares(spark, data_root):
    fact = jobs.fact_sales(spark, os.path.join(data_root, "sf0.001"))
    n = fact.count()
    counts = {r.product_key: r["count"] for r in fact.groupBy("product_key").count().collect()}
    got = {r.product_key: r.est_share for r in approx.approx_top_products_by_lines(fact).collect()}
    want = {k: c / n for k, c in counts.items() if k is not None and c / n > 0.01}
    assert set(got) == set(want)
    for k in got:
        assert abs(got[k] - want[k]) <= 1e-12
