"""The plans that large inputs take (shuffled joins, split hot keys, range segments) give
exactly the rows of the plans that small inputs take."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keelson.jobs import extracts, gold
from keelson.operators.quality import not_null_check
from keelson.plans import gold as G
from keelson.plans.audits import CHECKS_BY_NAME, Check, write_check_results
from keelson.sources.schemas import SILVER_DDL
from keelson.sources.tables import read_bronze_tables

from run_times import AS_OF, LOADED_AT


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def settings(spark):
    """Sets Spark settings for one test."""
    before = {}

    def set_all(**values):
        for name, value in values.items():
            name = "spark.sql." + name.replace("_", ".")
            before.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_all
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("job", [
    lambda s, d: gold.fact_sales(s, d, AS_OF),
    lambda s, d: gold.customer_join_fanout(s, d, AS_OF),
    lambda s, d: CHECKS_BY_NAME["bronze_sales_orphan_customers"].run(read_bronze_tables(s, d), AS_OF),
    lambda s, d: extracts.incremental_sales_merge(s, d, loaded_at=LOADED_AT),
], ids=["fact", "fanout", "orphans", "merge"])
def test_shuffled_joins_match_broadcast_joins(spark, data_root, settings, job):
    folder = os.path.join(data_root, "sf0.01")
    small = _rows(job(spark, folder))
    settings(autoBroadcastJoinThreshold="-1", adaptive_autoBroadcastJoinThreshold="-1")
    large = job(spark, folder)
    assert "BroadcastHashJoin" not in _plan(large)
    assert _rows(large) == small


def test_hot_customer_is_split(spark, settings):
    """Half of the lines, made up here, belong to one customer."""
    settings(
        autoBroadcastJoinThreshold="-1", adaptive_autoBroadcastJoinThreshold="-1",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="20KB", adaptive_skewJoin_skewedPartitionFactor="1.5",
        adaptive_advisoryPartitionSizeInBytes="20KB",
    )
    values = {"sls_ord_num": "cast(id as string)", "sls_cust_id": "if(id % 2 = 0, 1, id % 100)", "sls_prd_key": "'P'"}
    fields = [f.split() for f in SILVER_DDL["crm_sales_details"].split(",")]
    sales = spark.range(0, 50_000, 1, 8).select(
        *[F.expr(f"cast({values.get(name, 'null')} as {kind})").alias(name) for name, kind in fields]
    )
    products = spark.createDataFrame([("P", "Tents", "Road")], "product_number string, category string, product_line string")
    customers = spark.range(100).select(
        F.col("id").alias("customer_id"), F.lit("CU").alias("customer_number"), F.lit("Peru").alias("country"))
    lines = G.sales_with_dimensions(sales, products, customers)
    assert len(lines.where("country = 'Peru'").select("order_number").collect()) == 50_000
    lines.collect()
    assert "skew=true" in _plan(lines)


@pytest.mark.parametrize("job", [
    gold.customer_order_summary, gold.fact_sales, gold.fact_sales_unresolved_keys,
])
def test_sales_lines_are_not_sorted_for_large_lookups(spark, data_root, settings, monkeypatch, job):
    folder = os.path.join(data_root, "sf0.001")
    small = _rows(job(spark, folder, AS_OF))
    settings(autoBroadcastJoinThreshold="-1", adaptive_autoBroadcastJoinThreshold="-1")
    monkeypatch.setattr("keelson.operators.joins.LARGE_LOOKUP_ROWS", 0)
    large = job(spark, folder, AS_OF)
    assert "ShuffledHashJoin" in _plan(large) and "SortMergeJoin" not in _plan(large)
    assert _rows(large) == small


def test_sales_keys_are_reduced_before_the_shuffle(spark, data_root):
    t = read_bronze_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(CHECKS_BY_NAME["unsold_product_versions"].run(t, AS_OF))
    # From the bottom up, the sales scan is followed by an aggregate, then by the exchange.
    above_scan = plan[:plan.index("sls_prd_key:string")].splitlines()[::-1]
    first = next(line for line in above_scan if "Aggregate" in line or "Exchange" in line)
    assert "HashAggregate" in first


def test_report_without_keys_assigns_none(spark, data_root, monkeypatch):
    def fail(*args):
        raise AssertionError("keys were assigned")

    monkeypatch.setattr(G, "assign_surrogate_key", fail)
    assert gold.revenue_by_country_category(spark, os.path.join(data_root, "sf0.001"), AS_OF).count()


def test_products_with_segmented_next_start_match(spark, data_root, monkeypatch):
    from keelson.jobs import silver

    folder = os.path.join(data_root, "sf0.01")
    window = _rows(silver.silver_products(spark, folder, loaded_at=LOADED_AT))
    monkeypatch.setattr("keelson.operators.model.MAX_WINDOW_GROUP_ROWS", 0)
    segmented = _rows(silver.silver_products(spark, folder, loaded_at=LOADED_AT))
    assert segmented == window


def test_row_checks_count_only_the_offending_rows(spark, tmp_path, monkeypatch):
    """Sound rows are left out before they are counted or copied per check."""
    rows = [("CU1", "Peru")] * 5 + [("CU2", None), (None, None), (None, "Chile")]
    table = spark.createDataFrame(rows, "cid string, cntry string")
    checks = [Check("no_number", "places", row=not_null_check(["cid"], ["cid"])),
              Check("no_country", "places", row=not_null_check(["cntry"], ["cid"]))]
    observe, observed = type(table).observe, []

    def counted(df, *args):
        observed.append(df.count())
        return observe(df, *args)

    monkeypatch.setattr(type(table), "observe", counted)
    report = write_check_results(checks, {"places": table}, dt.date(2026, 1, 1), str(tmp_path / "report"))
    assert report == [("no_number", 2), ("no_country", 2)]
    assert observed == [4]  # one row per finding; a row that fails both checks counts for each
    assert spark.read.parquet(str(tmp_path / "report" / "places")).count() == 4
