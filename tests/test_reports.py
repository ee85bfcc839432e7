"""Reports on small hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from keelson.operators.joins import find_orphans
from keelson.operators.quality import check_whitespace
from keelson.plans import reports as R
from keelson.plans.silver import load_stamp

D = dt.date


def test_product_version_sales(spark):
    sales = spark.createDataFrame(
        [("o1", "p1 ", 1, D(2024, 3, 1), 10, 1, 10), ("o2", "P1", 1, D(2025, 3, 1), 20, 1, 20),
         ("o3", "P1", 1, D(2020, 1, 1), 5, 1, 5), ("o4", None, 1, D(2025, 1, 1), 5, 1, 5), ("o5", "P1", 1, None, 5, 1, 5)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_quantity int, sls_price int",
    )
    products = spark.createDataFrame(
        [(1, "c", "P1", "old", 1, "Road", D(2024, 1, 1), D(2024, 12, 31)), (2, "c", "P1", "new", 2, "Road", D(2025, 1, 1), None)],
        "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    rows = R.product_version_sales(sales, products).collect()
    assert {r.order_number: r.product_id for r in rows} == {"o1": 1, "o2": 2, "o3": None, "o4": None, "o5": None}


def test_cohort_retention(spark):
    sales = spark.createDataFrame(
        [(1, D(2024, 1, 5), 10), (1, D(2024, 1, 5), 10), (1, D(2024, 3, 1), 7), (2, D(2024, 1, 31), None), (3, D(2024, 2, 1), 1), (None, D(2024, 1, 1), 9)],
        "sls_cust_id long, sls_order_dt date, sls_sales int",
    )
    got = {(r.cohort_month, r.months_after): tuple(r)[2:] for r in R.customer_cohort_retention(sales).collect()}
    assert got == {
        (D(2024, 1, 1), 0): (2, 2, 1.0, 20), (D(2024, 1, 1), 2): (1, 2, 0.5, 7), (D(2024, 2, 1), 0): (1, 1, 1.0, 1),
    }


def test_unmatched_customer_numbers(spark):
    table = lambda name, keys: spark.createDataFrame([(k,) for k in keys], f"{name} string")
    rows = R.unmatched_customer_numbers(
        table("cst_key", ["CU1", "cu2 ", "CU2", None]), table("cid", ["CU1", "CU3"]), table("cid", ["cu1", "CU2"])
    ).collect()
    assert {tuple(r) for r in rows} == {("CU2", 2, 0, 1), ("CU3", 0, 1, 0)}


def test_load_stamp_keeps_the_clock_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        stamp = dt.datetime(2026, 1, 2, 3, 4, 5)
        assert spark.range(1).select(load_stamp(stamp).cast("string")).first()[0] == "2026-01-02 03:04:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_orphans_as_not_in_of_no_rows(spark):
    child, parent = spark.createDataFrame([(1,), (None,)], "k long"), spark.createDataFrame([], "p long")
    assert find_orphans(child, "k", parent, "p", null_aware=True).count() == 2


def test_leading_spaces_only(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("  ",), ("a",)], "v string")
    assert [r.v for r in check_whitespace(df, ["v"], leading_only=True).collect()] == [" a"]


def test_revenue_restatement(spark):
    sales = lambda rows: spark.createDataFrame(rows, "sls_order_dt date, sls_sales int")
    before = sales([(D(2024, 1, 5), 10), (D(2024, 1, 9), 5), (None, 3)])
    after = sales([(D(2024, 1, 5), 10), (D(2024, 2, 9), 6), (None, None)])
    got = {tuple(r) for r in R.revenue_restatement(before, after).collect()}
    assert got == {(D(2024, 1, 1), 2, 1, 15, 10, -5), (D(2024, 2, 1), 0, 1, 0, 6, 6), (None, 1, 1, 3, 0, -3)}
