"""Jobs over the raw lines of the daily sales delta files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from keelson.jobs.common import bronze, run_time, warehouse_store
from keelson.operators.merge import cleaned_deltas, upsert_sales
from keelson.plans.deliveries import add_delivery, log_delivery, stored_sales
from keelson.plans.reports import revenue_restatement
from keelson.plans.silver import clean_sales
from keelson.sources.extract_lines import accepted_rows, classify_lines, file_counts, rejected_lines
from keelson.sources.tables import read_table
from keelson.streaming.sales_stream import initialize_target

LINES_TABLE = "sales_extract_lines"


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_lines(read_table(spark, source_dir, LINES_TABLE))


def ingest_sales_extracts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed sales rows of every accepted delta-file line.  Rejected lines and the counts
    per file are stored in the warehouse."""
    classified = _classified(spark, source_dir)
    log_delivery(warehouse_store(spark, warehouse), classified, f"files-{uuid.uuid4().hex}")
    return accepted_rows(classified)


def sales_extract_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of the delta-file ingest: rejected lines with their reason."""
    return rejected_lines(_classified(spark, source_dir))


def sales_extract_file_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, rejected and skipped lines per delta file."""
    return file_counts(_classified(spark, source_dir))


def incremental_sales_merge(
    spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Upserts every accepted delta into the stored silver sales, by (order, product) pair
    in delivery order, and returns them.  A warehouse without silver sales gets them first.
    Rows written in this run carry ``loaded_at``; rejected lines are quarantined."""
    store, loaded_at = warehouse_store(spark, warehouse), run_time(loaded_at)
    initialize_target(store, clean_sales(bronze(spark, source_dir, "crm_sales_details"), loaded_at))
    add_delivery(store, read_table(spark, source_dir, LINES_TABLE), f"files-{uuid.uuid4().hex}", loaded_at)
    return stored_sales(store)


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late orders and corrections changed the revenue of each order month."""
    before = clean_sales(bronze(spark, source_dir, "crm_sales_details"), run_time(None))
    deltas = cleaned_deltas(accepted_rows(_classified(spark, source_dir)), run_time(None))
    return revenue_restatement(before, upsert_sales(before, deltas))
