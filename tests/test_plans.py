"""Physical-plan properties of the main jobs: built-ins only, no cartesian product,
pruned scans, and no unbounded single-partition window."""

from __future__ import annotations

import os

import pytest

from keelson.jobs import audits, gold, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [gold.fact_sales, gold.dim_customers, gold.revenue_by_country_category,
     silver.silver_customers, audits.silver_quality_suite, audits.bronze_sales_orphan_customers],
)
def test_no_python_udf_or_cartesian(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = audits.bronze_product_cost_check(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan
    assert "prd_nm" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_surrogate_key_avoids_global_window(spark, data_root):
    dc = gold.dim_customers(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(dc)
    # Rows are numbered per range partition; the one unpartitioned window runs over
    # the per-range counts inside the broadcast, never over the rows themselves.
    assert "Window" not in plan.split("BroadcastExchange")[0]
    counts = dc.groupBy().count().first()[0]
    assert sorted(r[0] for r in dc.select("customer_key").collect()) == list(range(1, counts + 1))


def test_fact_join_broadcasts_small_dimensions(spark, data_root):
    plan = _plan(gold.fact_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job", [silver.silver_customers, silver.silver_products, silver.silver_sales, silver.silver_demographics,
            silver.silver_locations, silver.silver_categories],
)
def test_generated_methods_are_small_enough_to_compile(spark, data_root, job):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times longer."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # which generates code only while it runs
    try:
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    assert stages.size() > 0
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_repeatable_preview(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = audits.preview_rows(spark, folder, n=5, order_by=["sls_sales", "sls_ord_num"])
    assert first.collect() == audits.preview_rows(spark, folder, n=50, order_by=["sls_sales", "sls_ord_num"]).collect()[:5]
    assert audits.preview_rows(spark, folder, n=5).count() == 5
