"""Profiling jobs over the six bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators.profile import approx_cardinality, column_profile
from keelson.sources.tables import read_bronze_tables


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of every bronze column."""
    return column_profile(read_bronze_tables(spark, source_dir))


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and estimated distinct values of every bronze column (HyperLogLog)."""
    return approx_cardinality(read_bronze_tables(spark, source_dir))
