"""Hard negatives against a plain recount, on vectors that the tests make up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, scores int"


def _recount(rows: list[tuple]) -> list[tuple]:
    """All results for anchors with ids divisible by 10, by loops over all rows."""
    used = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, at, label in used:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(at, v)), i, other) for i, v, other in used if i != anchor)
        for right, positive, _ in [x for x in scored if x[2] == label][:5]:
            wrong = [(i, -s) for s, i, other in scored if other != label and 50 * -right <= 100 * -s <= 95 * -right][:3]
            out += [(anchor, positive, rank, i, -right, s) for rank, (i, s) in enumerate(wrong, 1)]
    return sorted(out)


def test_results_agree_with_a_recount(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "QUERY_BLOCKS", 1)
    monkeypatch.setattr(hard_negatives, "LANES", 3)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 12))
    rows = [(n, (centres[n % 4] + rng.normal(size=12)).round(1 if n % 2 else 4).tolist(), int(rng.choice([n % 4, 3]))) for n in range(400)]
    rows += [(400 + n, rows[20][1], 3 * (n % 2)) for n in range(60)]  # ties
    rows += [(1000, None, 1), (1010, [0.5, None], 1), (1020, [float("nan")] * 12, 1), (1030, [float("inf")] * 12, 1), (1040, [0.1] * 12, None), (None, [0.1] * 12, 1),
             (1050, [], 1), (1060, [1.0, -2.0], 1), (1070, [0.0] * 12, 77)]
    frame = spark.createDataFrame([(*r, "x", 1, 1) for r in rows], SCHEMA).repartition(5)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _recount(rows)
    assert len(_recount(rows)) > 300
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_queries_are_not_broadcast(spark):
    """Every lane has a copy of the queries, so a broadcast would hold many times their size."""
    rows = [(n, [float(n % 7), float(n % 5)], n % 3) for n in range(60)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") % 10 == 0)
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [lane" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize(("width", "largest"), [(1, 3), (64, 300), (3000, 256), (40, 2_000_000)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    left, right = (rng.integers(-largest, largest + 1, (n, width)).astype(np.int32) for n in (7, 90))
    left[0], right[0], right[1] = largest, largest, -largest
    assert (hard_negatives.exact_products(left, right) == left.astype(np.int64) @ right.astype(np.int64).T).all()
    with pytest.raises(ValueError, match="scale the vectors down"):
        hard_negatives.exact_products(np.full((1, 4), 1 << 30), np.full((1, 4), 1 << 30))
