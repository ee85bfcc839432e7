"""Readers for table folders: one Parquet dataset per table, named after the table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.schemas import BRONZE_DDL, schema_of


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``{folder}/{name}.parquet``; the scan prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A bronze table with exactly its fixed columns, in order and with their types."""
    df = read_table(spark, folder, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(BRONZE_DDL[name]).fields])


def read_bronze_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(BRONZE_DDL)
) -> dict[str, DataFrame]:
    return {n: read_bronze(spark, folder, n) for n in names}
