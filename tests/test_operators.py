"""Operators on small made-up tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import (
    anti_join,
    count_by,
    derive_end_dates,
    repeated_rows,
)
from strata.operators import aggregates
from strata.operators import quality as q
from strata.plans import profiles, silver


def test_keep_latest_and_null_ids(spark):
    raw = spark.createDataFrame([
        ("1", "CU1", "A", "B", "S", "F", "2020-01-01"),
        ("1", "CU1", "A", "B", "S", "F", "2020-02-01"),
        ("1", "CU1", "A", "B", "S", "F", None),
        (None, "CU9", "X", "Y", "M", "M", "2021-01-01"),
        ("007", "CU7", " Ann ", "Lee ", " m", "Female", "2019-05-05"),
        ("7", "CU7", "Ann", "Lee", "S", "f", "2018-05-05"),
    ], ", ".join(f"{c} string" for c in ["cst_id", "cst_key", "cst_firstname", "cst_lastname",
                                          "cst_marital_status", "cst_gndr", "cst_create_date"]))
    out = silver.silver_customers(raw).orderBy("cst_id", "cst_create_date").collect()
    assert [(r.cst_id, r.cst_create_date) for r in out] == [
        (1, dt.date(2020, 2, 1)), (7, dt.date(2018, 5, 5)), (7, dt.date(2019, 5, 5))]
    ann = [r for r in out if r.cst_create_date == dt.date(2019, 5, 5)][0]
    assert (ann.cst_firstname, ann.cst_lastname, ann.cst_marital_status, ann.cst_gndr) == ("Ann", "Lee", "Married", "n/a")


def test_end_dates_ties_and_key_case(spark):
    raw = spark.createDataFrame([
        ("1", "AA-BB-X1", "n", "10", "M ", "2011-07-01", "2000-01-01"),
        ("2", "aa-bb-x1 ", "n", "10", "M ", "2012-07-01", None),
        ("3", "AA-BB-X1", "n", "10", "M ", "2013-07-01", None),
        ("5", "CC-DD-X2", "n", None, "R", "2011-07-01", None),
        ("4", "CC-DD-X2", "n", "abc", "R", "2011-07-01", None),
        ("6", "EE-FF-X1", "n", "12.5", None, "2010-07-01", None),
    ], "prd_id string, prd_key string, prd_nm string, prd_cost string, prd_line string, "
       "prd_start_dt string, prd_end_dt string")
    out = {r.prd_id: r for r in silver.silver_products(raw).collect()}
    assert out[1].prd_end_dt == dt.date(2012, 6, 30)
    assert out[2].prd_end_dt == dt.date(2013, 6, 30)
    assert out[3].prd_end_dt is None
    # tied start dates: the lower id ends the day before it starts
    assert out[4].prd_end_dt == dt.date(2011, 6, 30) and out[5].prd_end_dt is None
    assert out[6].prd_end_dt is None and out[6].prd_key == "X1" and out[6].cat_id == "EE_FF"
    assert [out[i].prd_cost for i in (4, 5, 6)] == [0, 0, 0]
    bad = q.check_date_order(silver.silver_products(raw), "prd_start_dt", ["prd_end_dt"]).collect()
    assert [r.prd_id for r in bad] == [4]


def test_derive_end_dates_generic(spark):
    df = spark.createDataFrame([("k", dt.date(2011, 7, 1)), ("k", dt.date(2012, 7, 1)), ("k", dt.date(2013, 7, 1))],
                               "k string, s date")
    out = derive_end_dates(df, ["k"], "s", [F.col("s")], "e").orderBy("s").collect()
    assert [r.e for r in out] == [dt.date(2012, 6, 30), dt.date(2013, 6, 30), None]


def test_anti_join_ignores_nulls(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "p int")
    only_one = spark.createDataFrame([(1,)], "p int")
    empty = spark.createDataFrame([], "p int")
    assert [r.k for r in anti_join(child, parent, child["k"], parent["p"]).collect()] == [2]
    assert [r.k for r in anti_join(child, only_one, child["k"], only_one["p"]).collect()] == [2]
    # NOT IN: a NULL parent key leaves nothing, an empty parent keeps every child row
    assert anti_join(child, parent, child["k"], parent["p"], null_aware=True).count() == 0
    assert [r.k for r in anti_join(child, only_one, child["k"], only_one["p"], null_aware=True).collect()] == [2]
    got = sorted((r.k is None, r.k) for r in anti_join(child, empty, child["k"], empty["p"], null_aware=True).collect())
    assert got == [(False, 1), (False, 2), (True, None)]


def test_counts_and_repeats(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x"), (None, None)], "x string, y string")
    assert sorted(tuple(r) for r in repeated_rows(df).collect()) == [("a", None, 2)]
    got = sorted(count_by(df, ["x"]).collect(), key=lambda r: (r.x is not None, r.x))
    assert [(r.x, r.row_count) for r in got] == [(None, 1), ("a", 2), ("b", 1)]


def test_quality_primitives(spark):
    df = spark.createDataFrame([(1, 5), (1, -1), (None, None), (2, 0)], "id int, cost int")
    assert sorted((r.id, r.row_count) for r in q.check_primary_key(df, "id").collect()
                  if r.id is not None) == [(1, 2)]
    assert q.check_primary_key(df, "id").where(F.col("id").isNull()).count() == 1
    assert sorted(r.cost for r in q.check_non_negative(df, "cost").collect() if r.cost is not None) == [-1]
    raw = spark.createDataFrame([("0",), ("2011010",), ("20501231",), ("18991231",), ("abcdefgh",), (None,),
                                 ("20130230",), ("-1",), ("20110101 ",)], "d string")
    got = {(r.shown, r.row_count) for r in q.check_compact_dates(raw, ["d"]).collect()}
    assert got == {(None, 1), ("2011010", 1), ("20501231", 1), ("18991231", 1), ("-1", 1)}
    text = spark.createDataFrame([(" a",), ("b ",), ("c",), (None,), ("\td",)], "v string")
    long = q.unpivot_text(text, "t", ["v"])
    assert sorted(r.value for r in q.check_whitespace(long).collect()) == [" a", "b "]


def test_repeated_rows_are_counted_in_tasks_of_limited_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(aggregates, "ROWS_IN_TASK", 50)
    df = spark.range(500).selectExpr("if(id < 300, NULL, id DIV 2) AS a", "if(id < 300, 'x', 'y') AS b")
    found = repeated_rows(df)
    found.explain()
    assert "11), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, "x", 300), *((k, "y", 2) for k in range(150, 250))], key=str)


def test_profiles_do_not_sort_all_values(spark, capsys):
    df = spark.createDataFrame([("a ",), ("bcd",), ("bcd",), (" ",), (None,)], "text string")
    found = profiles.profile_columns({"t": df, "empty": df.where("false")})
    found.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == [("empty", "text", 0, 0, 0, 0, 0, None, None, None, 0), ("t", "text", 5, 1, 1, 1, 3, 1, 3, "bcd", 2)]
