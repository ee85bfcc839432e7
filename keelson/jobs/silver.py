"""Silver jobs: each reads one bronze table from ``source_dir`` and cleans it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs.common import bronze, run_date, run_time, silver_table
from keelson.plans import silver as S
from keelson.sources.schemas import BRONZE_TABLES


def _silver(spark, source_dir, name, as_of=None, loaded_at=None) -> DataFrame:
    return silver_table(bronze(spark, source_dir, name), name, run_date(as_of), run_time(loaded_at))


def silver_customers(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Latest record per customer id, names trimmed, codes decoded."""
    return _silver(spark, source_dir, "crm_cust_info", loaded_at=loaded_at)


def silver_products(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Product versions with split keys, default cost, decoded line and derived validity."""
    return _silver(spark, source_dir, "crm_prd_info", loaded_at=loaded_at)


def silver_sales(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts and prices."""
    return _silver(spark, source_dir, "crm_sales_details", loaded_at=loaded_at)


def silver_demographics(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Demographics with conformed customer numbers, no future birth dates, decoded gender."""
    return _silver(spark, source_dir, "erp_cust_az12", as_of, loaded_at)


def silver_locations(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Locations with hyphen-free customer numbers and standardized countries."""
    return _silver(spark, source_dir, "erp_loc_a101", loaded_at=loaded_at)


def silver_categories(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category lookup, unchanged, with the load timestamp."""
    return _silver(spark, source_dir, "erp_px_cat_g1v2", loaded_at=loaded_at)


def product_history_drilldown(spark: SparkSession, source_dir: str, keys=None) -> DataFrame:
    """Version history of chosen raw product keys with the derived end dates.
    Without ``keys``, every raw key with more than one version is shown."""
    raw = bronze(spark, source_dir, "crm_prd_info")
    if keys is not None:
        chosen = spark.createDataFrame([(k,) for k in keys], "prd_key string")
    else:
        chosen = (
            raw.groupBy("prd_key").agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("n") > 1) & F.col("prd_key").isNotNull()).select("prd_key")
        )
    return S.product_history(raw, chosen)


def layer_row_reconciliation(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Bronze and silver row counts per table and the rows the cleaning dropped.
    Counts are taken in one job; each count prunes every column it does not need."""
    as_of, loaded_at = run_date(as_of), run_time(loaded_at)
    frames = []
    for name in BRONZE_TABLES:
        b = bronze(spark, source_dir, name)
        s = silver_table(b, name, as_of, loaded_at)
        for layer, df in (("bronze", b), ("silver", s)):
            frames.append(df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "n"))
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    out = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("layer") == "bronze", F.col("n"))).alias("bronze_rows"),
        F.sum(F.when(F.col("layer") == "silver", F.col("n"))).alias("silver_rows"),
    )
    return out.withColumn("dropped", F.col("bronze_rows") - F.col("silver_rows"))
