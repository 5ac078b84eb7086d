"""Literal cases of the cleansing rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import schemas
from strata.functions import (
    is_raw_null,
    map_codes,
    normalize_country,
    null_after,
    parse_compact_date,
    parse_iso_date,
    remove_separator,
    repair_price,
    repair_sales,
    split_composite_key,
    strip_prefix,
    whole_number,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


# (sales, quantity, price) as raw text -> (sales out, price out)
REPAIR_CASES = [
    ("20", "2", "10", 20, 10),       # clean
    (None, "2", "10", 20, 10),       # missing sales
    ("0", "2", "10", 20, 10),        # zero sales
    ("-20", "2", "10", 20, 10),      # negative sales
    ("25", "2", "10", 20, 10),       # mismatch: price wins
    ("20", "2", "-10", 20, 10),      # negative price
    ("20", "2", None, 20, 10),       # price derived
    ("20", "2", "0", 0, 10),         # both rules read the originals
    ("25", "2", None, 25, 12),       # integer division
    ("-25", "2", None, None, -12),   # truncates toward zero
    (None, "2", None, None, None),   # nothing to derive from
    ("20", "0", None, 20, None),     # no division by zero
    ("20", "0", "10", 0, 10),        # zero quantity
    ("20", "-2", "10", -20, 10),     # quantity is never repaired
    ("20", None, "10", 20, 10),      # unknown comparison keeps sales
    ("abc", "2", "10", None, 10),    # junk is not an empty value
    ("20", "2", "abc", 20, None),    # junk is not an empty value
    (" 20 ", "2", "10", 20, 10),     # padded numbers parse
    ("  ", "2", "10", 20, 10),       # blank counts as empty
]


def test_repair_rules(spark):
    rows = [(s, q, p) for s, q, p, _, _ in REPAIR_CASES]
    df = spark.createDataFrame(rows, "s string, q string, p string")
    s, q, p = whole_number("s"), whole_number("q"), whole_number("p")
    out = df.select(repair_sales(s, q, p, is_raw_null("s")).alias("so"),
                    repair_price(s, q, p, is_raw_null("p")).alias("po")).collect()
    assert [(r.so, r.po) for r in out] == [(so, po) for *_, so, po in REPAIR_CASES]


def test_whole_number(spark):
    got = one_col(spark, [" 12 ", "12.5", "2.0", "n/a", "", None, "-5", "+7", "\t3", "99999999999"],
                  whole_number)
    assert got == [12, None, None, None, None, None, -5, 7, None, None]
    assert one_col(spark, [None, "abc", "12.5", " 12 ", "-5"], lambda c: whole_number(c, default=0)) == [0, 0, 0, 12, -5]


def test_code_lists(spark):
    marital = one_col(spark, [" s", "M ", "X", None, "m"], lambda c: map_codes(c, schemas.MARITAL_STATUS_CODES))
    assert marital == ["Single", "Married", "n/a", "n/a", "Married"]
    crm = one_col(spark, ["Female", "F ", " m", None, "U"], lambda c: map_codes(c, schemas.CRM_GENDER_CODES))
    assert crm == ["n/a", "Female", "Male", "n/a", "n/a"]
    erp = one_col(spark, [" female ", "MALE", "m", "", "Other", None],
                  lambda c: map_codes(c, schemas.ERP_GENDER_CODES))
    assert erp == ["Female", "Male", "Male", "n/a", "n/a", "n/a"]
    line = one_col(spark, ["S ", None, "r", "X", "T"], lambda c: map_codes(c, schemas.PRODUCT_LINE_CODES))
    assert line == ["other Sales", "n/a", "Road", "n/a", "Touring"]


def test_country(spark):
    got = one_col(spark, ["Germany", "us", "Canada", " Spain ", "", "   ", None, " de ", "Österreich", "\tUS"],
                  lambda c: normalize_country(c, schemas.COUNTRY_SYNONYMS))
    assert got == ["DE", "USA", "CN", "Spain", "n/a", "n/a", "n/a", "DE", "Österreich", "\tUS"]


def test_key_reshaping(spark):
    df = spark.createDataFrame([("AB-CD-EF-12",), ("AB",), (None,)], "k string")
    cat, num = split_composite_key(F.col("k"))
    assert [tuple(r) for r in df.select(cat, num).collect()] == [("AB_CD", "EF-12"), ("AB", ""), (None, None)]
    assert one_col(spark, ["NASCU1", "nasCU1", "CU1", "NASNAS1", None, "NA"],
                   lambda c: strip_prefix(c, "NAS")) == ["CU1", "CU1", "CU1", "NAS1", None, "NA"]
    assert one_col(spark, ["CU-00-1", None, "CU1"], lambda c: remove_separator(c, "-")) == ["CU001", None, "CU1"]


def test_compact_dates(spark):
    got = one_col(spark, ["20101229", "20990101", "0", "32154", "20100230", "00000101", None, "20101229 ",
                          " 2010122", "-2010122", "2010122a", "20120229", "20130229", "19000101"],
                  parse_compact_date)
    assert got == [dt.date(2010, 12, 29), dt.date(2099, 1, 1), None, None, None, None, None,
                   dt.date(2010, 12, 29), None, None, None, dt.date(2012, 2, 29), None, dt.date(1900, 1, 1)]


def test_iso_dates(spark):
    got = one_col(spark, ["2010-01-05", "2010-01-05 junk", "12345-01-01", "2010-1-5", "0000-00-00",
                          "1975-13-01", "12/05/1980", "unknown", "", None, "2024-02-29", "0001-01-01"],
                  parse_iso_date)
    assert got == [dt.date(2010, 1, 5), None, None, None, None, None, None, None, None, None,
                   dt.date(2024, 2, 29), dt.date(1, 1, 1)]


def test_future_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(1916, 2, 10),), (dt.date(2025, 1, 2),)], "d date")
    assert [r[0] for r in df.select(null_after("d", dt.date(2025, 1, 1))).collect()] == [
        dt.date(2025, 1, 1), dt.date(1916, 2, 10), None]
