"""Modeling operators: dedup, validity, surrogate keys and anti joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.operators.joins import anti_join_keys
from keelson.operators.model import assign_surrogate_key, latest_per_key
from keelson.plans.silver import clean_products

from run_times import LOADED_AT


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 1)), (1, "b", dt.date(2024, 3, 1)), (1, "c", None),
         (None, "d", dt.date(2025, 1, 1)), (2, "e", None)],
        "id bigint, v string, d date",
    )
    got = sorted(tuple(r) for r in latest_per_key(df, "id", "d").collect())
    assert got == [(1, "b", dt.date(2024, 3, 1)), (2, "e", None)]


def _products(spark, rows):
    return spark.createDataFrame(
        rows,
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )


def test_validity_from_next_start(spark):
    raw = _products(spark, [
        (1, "AA-BB-X", "x", None, "M ", dt.datetime(2023, 1, 1), dt.datetime(2022, 1, 1)),
        (2, "AA-BB-X", "x", 5, "r", dt.datetime(2024, 3, 1, 10, 30), None),
        (3, "CC-DD-X", "x", -1, None, dt.datetime(2023, 6, 1), None),
    ])
    got = sorted(
        (r.prd_id, r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_start_dt, r.prd_end_dt)
        for r in clean_products(raw, LOADED_AT).collect()
    )
    assert got == [
        (1, "AA_BB", "X", 0, "Mountain", dt.date(2023, 1, 1), dt.date(2024, 2, 29)),
        (2, "AA_BB", "X", 5, "Road", dt.date(2024, 3, 1), None),
        (3, "CC_DD", "X", -1, "n/a", dt.date(2023, 6, 1), None),
    ]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_surrogate_keys_are_gapless_in_order(spark, buckets):
    # A third of the rows share one leading key, so one value spans several ranges.
    rows = [(i % 50 if i % 3 else 7, f"n{i:04d}") for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, name string").repartition(5)
    keyed = assign_surrogate_key(df, [F.col("k").asc_nulls_first(), F.col("name").asc_nulls_first()], "sk", buckets)
    got = [(r.sk, r.k, r.name) for r in keyed.orderBy("sk").collect()]
    assert [g[0] for g in got] == list(range(1, 601))
    assert [(g[1], g[2]) for g in got] == sorted((k, n) for k, n in rows)


def test_surrogate_keys_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert assign_surrogate_key(df, [F.col("k")], "sk").count() == 0


def test_anti_join_ignores_nulls(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "fk bigint")
    parent = spark.createDataFrame([(1,), (None,)], "pk bigint")
    got = sorted(r[0] for r in anti_join_keys(child, "fk", parent, "pk").collect())
    assert got == [2, 2]


def test_surrogate_keys_spread_exact_copies(spark):
    # A third of the rows are copies of one row.
    rows = [(7, "same")] * 300 + [(i, f"n{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k bigint, name string")
    keyed = assign_surrogate_key(df, [F.col("k").asc_nulls_first(), F.col("name").asc_nulls_first()], "sk", 8)
    assert sorted(r.sk for r in keyed.collect()) == list(range(1, 901))
    got = [(r.k, r.name) for r in keyed.orderBy("sk").collect()]
    assert got == sorted(rows)


@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_next_value_matches_lead_with_hot_and_null_keys(spark, buckets):
    from pyspark.sql import Window

    from keelson.operators.model import with_next_value

    rows = [("hot", i // 3, i) for i in range(300)] + [(None, i, i) for i in range(40)]
    rows += [(f"k{i % 7}", i % 5, i) for i in range(70)] + [("hot", 5, 7)] * 20
    df = spark.createDataFrame(rows, "k string, s int, id int")
    got = with_next_value(df, "k", ["s", "id"], "s", "nxt", buckets, max_group_rows=0)
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
    want = df.withColumn("nxt", F.lead("s").over(w))
    key = lambda r: (r.k is None, r.k or "", r.s, r.id, r.nxt is None, r.nxt or 0)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)
    plain = with_next_value(df, "k", ["s", "id"], "s", "nxt", buckets)
    assert sorted(plain.collect(), key=key) == sorted(want.collect(), key=key)


def test_derive_validity(spark):
    from keelson.operators.model import derive_validity

    df = spark.createDataFrame(
        [("A", dt.datetime(2023, 1, 1), 1), ("A", dt.datetime(2024, 3, 1), 2), ("B", dt.datetime(2024, 1, 1), 3)],
        "k string, s timestamp_ntz, id bigint",
    )
    got = sorted((r.id, r.end) for r in derive_validity(df, "k", "s", ["id"], "end").collect())
    assert got == [(1, dt.date(2024, 2, 29)), (2, None), (3, None)]
