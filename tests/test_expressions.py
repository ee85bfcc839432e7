"""Cleansing expressions on small rows built here, edge cases included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions import expressions as X

# (amount, quantity, price) -> (repaired amount, repaired price, still fails the audit)
REPAIRS = [
    (20, 2, 10, 20, 10, False),
    (None, 2, 10, 20, 10, False),
    (0, 2, 10, 20, 10, False),
    (-20, 2, 10, 20, 10, False),
    (25, 2, 10, 20, 10, False),
    (20, 2, -10, 20, 10, False),
    (20, 2, None, 20, 10, False),
    (30, 2, -10, 20, 15, True),
    (None, 2, -10, 20, None, True),
    (7, 2, None, 7, 3, True),
    (-7, 2, None, None, -3, True),
    (20, 2, 0, 0, 10, True),
    (20, 0, 10, 0, 10, True),
    (20, 0, None, 20, None, True),
    (20, None, 10, 20, 10, True),
    (None, 2, None, None, None, True),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame(
        [r[:3] for r in REPAIRS], "a int, q int, p int"
    )
    out = df.select(
        X.repaired_amount("a", "q", "p").alias("a2"),
        F.col("q"),
        X.repaired_price("a", "q", "p").alias("p2"),
    ).select("a2", "p2", X.amount_mismatch("a2", "q", "p2").alias("bad"))
    got = [(r.a2, r.p2, bool(r.bad)) for r in out.collect()]
    assert got == [(r[3], r[4], r[5]) for r in REPAIRS]


def test_repair_overflow_is_an_error(spark):
    df = spark.createDataFrame([(1, 2**30, 4)], "a int, q int, p int")
    with pytest.raises(Exception, match="4294967296"):
        df.select(X.repaired_amount("a", "q", "p")).collect()


@pytest.mark.parametrize(
    "mapping,value,expected",
    [
        (X.CRM_GENDER_CODES, " f ", "Female"),
        (X.CRM_GENDER_CODES, "Female", "n/a"),
        (X.CRM_GENDER_CODES, "", "n/a"),
        (X.CRM_GENDER_CODES, None, "n/a"),
        (X.ERP_GENDER_CODES, "M", "Male"),
        (X.ERP_GENDER_CODES, "m", "Male"),
        (X.ERP_GENDER_CODES, " male ", "Male"),
        (X.ERP_GENDER_CODES, "x", "n/a"),
        (X.PRODUCT_LINE_CODES, "t ", "Total Sales"),
        (X.MARITAL_STATUS_CODES, " s", "Single"),
    ],
)
def test_decode(spark, mapping, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(X.decode_code("v", mapping)).first()[0] == expected


@pytest.mark.parametrize(
    "value,expected",
    [(" DE", "Germany"), ("usa", "United States"), (" ", "n/a"), (None, "n/a"),
     (" Peru ", "Peru"), ("españa", "españa"), ("\tDE", "\tDE")],
)
def test_standardize_country(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(X.standardize_value("v", X.COUNTRY_ALIASES)).first()[0] == expected


def test_key_splitting_and_conforming(spark):
    df = spark.createDataFrame(
        [("AA-BB-X-1", "NASCU1", "CU-0-1"), ("AA-BB", "nasCU1", None), (None, "NASNAS1", "-")],
        "k string, c string, l string",
    )
    rows = df.select(
        X.category_id("k"), X.product_number("k"), X.strip_prefix("c", "NAS"), X.remove_chars("l", "-")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("AA_BB", "X-1", "CU1", "CU01"),
        ("AA_BB", "", "CU1", None),
        (None, None, "NAS1", ""),
    ]


def test_int_dates(spark):
    df = spark.createDataFrame(
        [(20240229,), (0,), (2024013,), (202401311,), (None,), (20240231,), (-2024010,)], "d int"
    )
    got = [r[0] for r in df.select(X.int_to_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_strict_int_dates_raise(spark):
    df = spark.createDataFrame([(20240231,)], "d int")
    with pytest.raises(Exception):
        df.select(X.int_to_date_strict("d")).collect()


def test_prefer_source_and_padding(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, None)], "a string, b string"
    )
    assert [r[0] for r in df.select(X.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a", "n/a"]
    pads = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,), ("\ta",)], "v string")
    assert [r[0] for r in pads.select(X.is_padded("v")).collect()] == [True, True, False, None, False]


def test_bad_int_date(spark):
    df = spark.createDataFrame(
        [(0,), (-5,), (12345,), (20600101,), (20240231,), (None,), (19000101,), (20500101,)], "d int"
    )
    got = [r[0] for r in df.select(X.bad_int_date("d")).collect()]
    assert got == [True, True, True, True, False, None, False, False]
