"""Reports over the star schema and the join and survivorship reviews of gold.

Aggregations group the enriched fact directly: the dimension attributes were taken
from the same dimension rows that gave the fact its keys, so no report re-joins the
fact to a dimension.  Every aggregate combines map-side before its shuffle, so a
customer or product holding a large share of the lines does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.expressions import match_key, prefer_source
from keelson.operators.profile import reconcile_sources
from keelson.operators.quality import check_join_fanout


def products_per_category(products_dim: DataFrame) -> DataFrame:
    """Number of dimension products per category text, NULL a group of its own."""
    return products_dim.groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))


def revenue_by_country_category(enriched_fact: DataFrame) -> DataFrame:
    """Revenue, quantity and line count per (country, category)."""
    return enriched_fact.groupBy("country", "category").agg(
        F.sum(F.col("sales_amount").cast("long")).alias("revenue"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def monthly_sales_by_product_line(enriched_fact: DataFrame) -> DataFrame:
    """Revenue, quantity and distinct orders per (first day of month, product line)."""
    return (
        enriched_fact.withColumn("month", F.trunc("order_date", "month"))
        .groupBy("month", "product_line")
        .agg(
            F.sum(F.col("sales_amount").cast("long")).alias("revenue"),
            F.sum(F.col("quantity").cast("long")).alias("quantity"),
            F.count_distinct("order_number").alias("orders"),
        )
    )


def top_customers_by_revenue(enriched_fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customers with the highest revenue, ranked 1..n; ties by smaller
    customer id, then smaller customer key.  Per-customer totals are combined
    map-side; the top ``n`` are taken per partition and merged, never sorted whole."""
    per_customer = (
        enriched_fact.where(F.col("customer_key").isNotNull())
        # Id, number and country come from the dimension row of the key, so grouping
        # by them as well keeps one group per key and a hash aggregate.
        .groupBy("customer_key", "customer_id", "customer_number", "country")
        .agg(
            F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0)).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    order = [F.col("revenue").desc(), F.col("customer_id").asc_nulls_first(), F.col("customer_key").asc()]
    top = per_customer.orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "customer_key", "customer_id", "customer_number", "country", "revenue", "lines"
    )


def customer_order_summary(enriched_fact: DataFrame) -> DataFrame:
    """Per customer key: first and last order date, distinct orders, lines and revenue.
    The distinct count is planned as a two-level aggregate on (customer, order), so a
    customer with a large share of the lines is spread over its orders."""
    return (
        enriched_fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", "customer_id", "customer_number")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0)).alias("revenue"),
        )
    )


def customer_fanout(customers_joined: DataFrame) -> DataFrame:
    """Customer ids that occur in more than one row after the ERP enrichment."""
    return check_join_fanout(customers_joined, "cst_id")


def product_fanout(products_joined: DataFrame) -> DataFrame:
    """Product numbers that occur in more than one row after the category join."""
    return check_join_fanout(products_joined, "prd_key")


def gender_reconciliation(customers_with_demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs with the gender the dimension derives."""
    return reconcile_sources(
        customers_with_demographics,
        "cst_gndr",
        "erp_gen",
        prefer_source("crm_gender", "erp_gender"),
        ("crm_gender", "erp_gender", "gender"),
    )


def monthly_sales_by_country(enriched_fact: DataFrame) -> DataFrame:
    """Revenue and distinct customer ids per (first day of month, customer country)."""
    return (
        enriched_fact.withColumn("month", F.trunc("order_date", "month"))
        .groupBy("month", "country")
        .agg(
            F.sum(F.col("sales_amount").cast("long")).alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def product_version_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every silver sales line with the product versions valid on its order date.

    The lines meet only the versions of their own product number, and the dates are
    compared then; a line without a valid version keeps NULL version columns.
    """
    versions = products.where("prd_key is not null and prd_start_dt is not null").select(
        match_key("prd_key").alias("_key"),
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("version_start"),
        F.col("prd_end_dt").alias("version_end"),
    )
    valid = (
        (match_key("sls_prd_key") == F.col("_key"))
        & (F.col("version_start") <= F.col("sls_order_dt"))
        & (F.col("version_end").isNull() | (F.col("version_end") >= F.col("sls_order_dt")))
    )
    lines = sales.join(versions, valid, "left")
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[c for c in versions.columns if c != "_key"],
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first order and number of months after it: the customers who ordered,
    their share of the cohort, and their revenue.  Sales are first summed per customer and
    month, so a customer with very many lines is a few rows in the joins."""
    months = (
        sales.where("sls_cust_id is not null and sls_order_dt is not null")
        .groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum(F.col("sls_sales").cast("long")).alias("revenue"))
    )
    first = Window.partitionBy("sls_cust_id")
    cohorts = months.withColumn("cohort_month", F.min("month").over(first)).withColumn(
        "months_after", F.months_between("month", "cohort_month").cast("int")
    )
    counted = cohorts.groupBy("cohort_month", "months_after").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    # Everyone in a cohort ordered in its first month; one row per month pair from here on.
    whole = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(whole)
    return counted.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_after",
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def unmatched_customer_numbers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer numbers that at least one of three sources lacks, with each one's rows.
    ``customers`` has ``cst_key``, the others a conformed ``cid``."""
    sources = {"crm_rows": (customers, "cst_key"), "demographics_rows": (demographics, "cid"), "location_rows": (locations, "cid")}
    rows = None
    for name, (df, key) in sources.items():
        here = [F.lit(int(n == name)).cast("long").alias(n) for n in sources]
        own = df.where(F.col(key).isNotNull()).select(match_key(key).alias("customer_number"), *here)
        rows = own if rows is None else rows.unionByName(own)
    counts = rows.groupBy("customer_number").agg(*[F.sum(n).alias(n) for n in sources])
    return counts.where(F.least(*sources) == 0)


def revenue_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and revenue per order month in two states of silver sales, and the change.
    Each state is summed per month first, so only months are compared."""
    sides = []
    for name, sales in (("before", before), ("after", after)):
        months = sales.groupBy(F.trunc("sls_order_dt", "month").alias("month")).agg(
            F.count(F.lit(1)).alias(f"lines_{name}"), F.sum(F.col("sls_sales").cast("long")).alias(f"revenue_{name}")
        )
        sides.append(months)
    values = ["lines_before", "lines_after", "revenue_before", "revenue_after"]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("month")
    totals = both.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values])
    return totals.withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
