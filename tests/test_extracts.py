"""Delta-file parsing and the sales upsert, on lines built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from keelson.plans.silver import clean_sales
from keelson.sources.extract_lines import (
    HEADER,
    accepted_rows,
    classify_lines,
    file_counts,
    rejected_lines,
)

F1 = "sales_details_20260701_b000.csv"
F2 = "sales_details_20260702_b000.csv"

LINES = [
    (F1, 1, HEADER),
    (F1, 2, "SO1,P-1,7,20260701,20260705,20260710,20,2,10"),
    (F1, 3, "SO2,P-2,,20260701,,,,1,\r"),
    (F1, 4, ""),
    (F1, 5, "SO3,P-3,7,20260701,20260705,20260710,20,2"),
    (F1, 6, "SO3,P-3,7,20260701,20260705,20260710,20,2,10,1"),
    (F1, 7, "SO4,P-4,N/A,20260701,20260705,20260710,20,2,10"),
    (F1, 8, "SO5,P-5,7,20260701,20260705,20260710,1.200,50,2,10"),
    (F1, 9, '"SO6",P-6,7,20260701,20260705,20260710,20,2,10'),
    (F1, 10, " SO7 ,P-7,7,20260701,20260705,20260710,20,2,10"),
    (F1, 11, "SO8," + "P" * 51 + ",7,20260701,20260705,20260710,20,2,10"),
    (F1, 12, "SO9,P-9,7,20260701,20260705,20260710,3000000000,2,10"),
    (F1, 13, "SO9,P-9,-7,20260701,20260705,20260710,-20,+2,10"),
    (F2, 1, HEADER + "\r"),
    (F2, 2, "SO1,P-1,7,20260701,20260705,20260710,30,3,10\r"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_classification(spark):
    c = classify_lines(_lines(spark))
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in c.collect()}
    assert got[(F1, 1)] == ("skipped", None)
    assert got[(F1, 4)] == ("skipped", None)
    assert got[(F2, 1)] == ("skipped", None)
    assert got[(F1, 3)] == ("accepted", None)
    assert got[(F1, 5)] == ("rejected", "field_count")
    assert got[(F1, 6)] == ("rejected", "field_count")
    assert got[(F1, 7)] == ("rejected", "bad_number")
    assert got[(F1, 8)] == ("rejected", "field_count")
    assert got[(F1, 9)] == ("accepted", None)
    assert got[(F1, 10)] == ("accepted", None)
    assert got[(F1, 11)] == ("rejected", "too_long")
    assert got[(F1, 12)] == ("rejected", "bad_number")
    assert got[(F1, 13)] == ("rejected", "bad_number")
    counts = {r.file_name: (r.accepted, r.rejected, r.skipped) for r in file_counts(c).collect()}
    assert counts == {F1: (4, 7, 2), F2: (1, 0, 1)}
    assert rejected_lines(c).count() == 7


def test_accepted_rows_keep_text_and_nulls(spark):
    rows = {(r.file_name, r.line_no): r for r in accepted_rows(classify_lines(_lines(spark))).collect()}
    r = rows[(F1, 3)]
    assert (r.sls_ord_num, r.sls_cust_id, r.sls_ship_dt, r.sls_sales, r.sls_quantity, r.sls_price) == (
        "SO2", None, None, None, 1, None)
    assert rows[(F1, 9)].sls_ord_num == '"SO6"'
    assert rows[(F1, 10)].sls_ord_num == " SO7 "


def _silver_start(spark):
    raw = spark.createDataFrame(
        [("SO1", "P-1", 7, 20260101, 20260105, 20260110, 20, 2, 10),
         ("SO1", "P-1", 7, 20260101, 20260105, 20260110, 20, 2, 10),
         ("SO0", "P-0", 7, 20260101, 20260105, 20260110, 5, 1, 5),
         (None, "P-0", 7, 20260101, 20260105, 20260110, 5, 1, 5)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    return clean_sales(raw, dt.datetime(2026, 1, 1))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _delta(spark, day, amount):
    line = f"SO1,P-1,7,20260101,20260105,20260110,{amount},1,{amount}"
    return spark.createDataFrame([(f"sales_details_{day}_b000.csv", 2, line)], "file_name string, line_no bigint, line string")
