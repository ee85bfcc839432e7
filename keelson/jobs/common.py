"""Shared pieces of the jobs: run parameters and the silver snapshot built from bronze."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from keelson.plans import silver as S
from keelson.session import checkpoint_dir
from keelson.sources.schemas import BRONZE_TABLES
from keelson.sources.store import TableStore
from keelson.sources.tables import read_bronze


def run_date(as_of: dt.date | None) -> dt.date:
    """The run date: ``as_of`` when given, else today, fixed once per run."""
    return as_of or dt.date.today()


def run_time(loaded_at: dt.datetime | None) -> dt.datetime:
    """The load timestamp: ``loaded_at`` when given, else now, fixed once per run."""
    return loaded_at or dt.datetime.now().replace(microsecond=0)


def bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_bronze(spark, source_dir, name)


def silver_table(
    bronze_df: DataFrame, name: str, as_of: dt.date, loaded_at: dt.datetime
) -> DataFrame:
    """The silver table ``name`` computed from its bronze table."""
    return S.clean_table(name, bronze_df, as_of, loaded_at)


class SilverTables(Mapping):
    """The silver tables of a folder by name; each is prepared when it is first asked for."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date, loaded_at: dt.datetime):
        self._build = cache(lambda name: silver_table(bronze(spark, source_dir, name), name, as_of, loaded_at))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in BRONZE_TABLES:
            raise KeyError(name)
        return self._build(name)

    def __iter__(self):
        return iter(BRONZE_TABLES)

    def __len__(self):
        return len(BRONZE_TABLES)


def silver_tables(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, loaded_at: dt.datetime | None = None
) -> SilverTables:
    """The six silver tables computed from the bronze tables in ``source_dir``."""
    return SilverTables(spark, source_dir, run_date(as_of), run_time(loaded_at))


def warehouse_store(spark: SparkSession, warehouse: str | None) -> TableStore:
    """The store at ``warehouse``, or a new one in the session's shared checkpoint
    folder when no location is given."""
    root = warehouse or f"{checkpoint_dir(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex[:10]}"
    return TableStore(spark, root)
