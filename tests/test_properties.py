"""Generated inputs: the parsing rules equal plain-Python statements of them,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st


from strata import jobs
from strata.functions import parse_compact_date, parse_iso_date, whole_number
from tests.compare import normalise

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def py_whole_number(x):
    if x is None:
        return None
    t = x.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def _date(y, m, d):
    if y < 1 or not 1 <= m <= 12 or not 1 <= d <= calendar.monthrange(y, m)[1]:
        return None
    return dt.date(y, m, d)


def py_compact(x):
    if x is None:
        return None
    t = x.rstrip(" ")
    if not re.fullmatch(r"[0-9]{8}", t):
        return None
    return _date(int(t[:4]), int(t[4:6]), int(t[6:]))


def py_iso(x):
    if x is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
        return None
    return _date(int(x[:4]), int(x[5:7]), int(x[8:]))


numberish = st.one_of(
    st.none(),
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str),
    st.text(alphabet=" +-0123456789.\t", max_size=12),
)
dateish = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.strftime("%Y%m%d").zfill(8)),
    st.text(alphabet="0123456789 -", min_size=6, max_size=10),
    st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}{t[1]:02d}{t[2]:02d}"),
)
isoish = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: f"{d.year:04d}-{d.month:02d}-{d.day:02d}"),
    st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(alphabet="0123456789-/ ", max_size=11),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(numberish, dateish, isoish), min_size=1, max_size=60))
def test_parsers_match_python(spark, rows):
    df = spark.createDataFrame(rows, "n string, c string, i string")
    got = df.select(whole_number("n").alias("n"), parse_compact_date("c").alias("c"),
                    parse_iso_date("i").alias("i")).collect()
    assert [(r.n, r.c, r.i) for r in got] == [(py_whole_number(n), py_compact(c), py_iso(i)) for n, c, i in rows]


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    base = {name: normalise(getattr(jobs, name)(spark, sf_small).collect())
            for name in ["silver_customers", "silver_products", "dim_customers", "customer_report"]}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for name, rows in base.items():
            assert normalise(getattr(jobs, name)(spark, sf_small).collect()) == rows, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
