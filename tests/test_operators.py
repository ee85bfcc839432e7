"""DataFrame-level operators on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.functions.expressions import COUNTRY_ALIASES, ERP_GENDER_CODES
from keelson.operators.joins import find_orphans, find_unreferenced
from keelson.operators.profile import profile_domain, profile_mapping
from keelson.operators.quality import (
    check_amounts,
    check_date_order,
    check_int_dates,
    check_primary_key,
    check_whitespace,
)


def test_orphans_plain_and_null_aware(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "fk bigint")
    parent = spark.createDataFrame([(1,), (None,)], "pk bigint")
    assert [r.fk for r in find_orphans(child, "fk", parent, "pk").collect()] == [2]
    assert find_orphans(child, "fk", parent, "pk", null_aware=True).count() == 0
    parent_no_null = spark.createDataFrame([(1,)], "pk bigint")
    assert [r.fk for r in find_orphans(child, "fk", parent_no_null, "pk", null_aware=True).collect()] == [2]


def test_unreferenced_on_computed_key(spark):
    dim = spark.createDataFrame([("AA-BB-X1",), ("AA-BB-X2",), (None,)], "k string")
    fact = spark.createDataFrame([("X1",), (None,)], "fk string")
    out = find_unreferenced(dim, F.substr(F.col("k"), F.lit(7)), fact, "fk")
    assert [r.k for r in out.collect()] == ["AA-BB-X2"]


def test_primary_key_reports_duplicates_and_lone_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    got = sorted((r.k is None, r.k, r.row_count) for r in check_primary_key(df, "k").collect())
    assert got == [(False, 1, 2), (True, None, 1)]


def test_whitespace_leading_only(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), (None,)], "v string")
    assert sorted(r.v for r in check_whitespace(df, ["v"]).collect()) == [" a", "a "]
    assert [r.v for r in check_whitespace(df, ["v"], leading_only=True).collect()] == [" a"]


def test_row_checks(spark):
    sales = spark.createDataFrame(
        [(20240105, 20240104, 20240110, 30, 2, -10), (0, 1, 1, 20, 2, 10), (20240105, 20240105, 20240105, 20, 2, 10)],
        "o int, s int, d int, a int, q int, p int",
    )
    assert check_date_order(sales, "o", ["s", "d"]).count() == 1
    assert check_int_dates(sales, "o").count() == 1
    assert [tuple(r) for r in check_amounts(sales, "a", "q", "p").collect()] == [(30, 2, -10)]


def test_profiles(spark):
    df = spark.createDataFrame([("M",), (" male ",), ("m",), (None,), ("M",)], "gen string")
    dom = sorted((r.column_name, r.value or "") for r in profile_domain(df, ["gen"]).collect())
    assert dom == [("gen", ""), ("gen", " male "), ("gen", "M"), ("gen", "m")]
    from keelson.functions.expressions import decode_code

    mapping = {r.gen_raw: r.gen_clean for r in profile_mapping(
        df, "gen", lambda c: decode_code(c, ERP_GENDER_CODES), "gen_raw", "gen_clean").collect()}
    assert mapping == {"M": "Male", " male ": "Male", "m": "Male", None: "n/a"}
    assert COUNTRY_ALIASES["USA"] == "United States"
