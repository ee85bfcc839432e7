"""Audit jobs: each bronze or silver check as its own job, and the two suites."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keelson.jobs.common import run_date, silver_tables
from keelson.operators.quality import preview
from keelson.plans import audits as A
from keelson.session import checkpoint_dir
from keelson.sources.tables import read_bronze, read_bronze_tables


def _bronze_check(name: str, spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    return A.CHECKS_BY_NAME[name].run(read_bronze_tables(spark, source_dir), run_date(as_of))


def _silver_check(name: str, spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    as_of = run_date(as_of)
    return A.CHECKS_BY_NAME[name].run(silver_tables(spark, source_dir, as_of), as_of)


def preview_rows(
    spark: SparkSession, source_dir: str, n: int = 1000, table: str = "crm_sales_details", order_by: Sequence[str] = ()
) -> DataFrame:
    """``n`` rows of a raw table: any, or the first by the columns ``order_by``."""
    return preview(read_bronze(spark, source_dir, table), n, order_by)


def bronze_customer_drilldown(spark: SparkSession, source_dir: str, ids=None) -> DataFrame:
    """Every raw record of the chosen customer ids (default: the duplicated ids)."""
    return A.customer_drilldown(read_bronze(spark, source_dir, "crm_cust_info"), ids)


def bronze_sales_bad_int_dates(spark: SparkSession, source_dir: str, column: str = "sls_order_dt") -> DataFrame:
    """Raw integer dates of ``column`` that cannot be a date."""
    return A.bad_int_dates(read_bronze(spark, source_dir, "crm_sales_details"), column)


def bronze_customer_key_check(spark, source_dir):
    """Bronze customer ids that are NULL or repeated, with their row counts."""
    return _bronze_check("bronze_customer_key_check", spark, source_dir)


def bronze_customer_whitespace(spark, source_dir):
    """Bronze customers with padded names or gender codes."""
    return _bronze_check("bronze_customer_whitespace", spark, source_dir)


def bronze_customer_code_domains(spark, source_dir):
    """Distinct raw marital status and gender codes."""
    return _bronze_check("bronze_customer_code_domains", spark, source_dir)


def bronze_product_key_check(spark, source_dir):
    """Bronze product version ids that are NULL or repeated."""
    return _bronze_check("bronze_product_key_check", spark, source_dir)


def bronze_product_whitespace(spark, source_dir):
    """Bronze product names with leading or trailing spaces."""
    return _bronze_check("bronze_product_whitespace", spark, source_dir)


def bronze_product_cost_check(spark, source_dir):
    """Bronze product costs that are negative or missing."""
    return _bronze_check("bronze_product_cost_check", spark, source_dir)


def bronze_product_line_domain(spark, source_dir):
    """Distinct raw product line codes."""
    return _bronze_check("bronze_product_line_domain", spark, source_dir)


def bronze_product_date_order(spark, source_dir):
    """Bronze product versions whose source end precedes their start."""
    return _bronze_check("bronze_product_date_order", spark, source_dir)


def unsold_product_versions(spark, source_dir):
    """Bronze product versions whose product number is on no sales line."""
    return _bronze_check("unsold_product_versions", spark, source_dir)


def bronze_sales_orphan_customers(spark, source_dir):
    """Bronze sales lines whose customer id matches no bronze customer."""
    return _bronze_check("bronze_sales_orphan_customers", spark, source_dir)


def bronze_sales_date_order(spark, source_dir):
    """Bronze sales lines ordered after their ship or due date."""
    return _bronze_check("bronze_sales_date_order", spark, source_dir)


def bronze_sales_amount_check(spark, source_dir):
    """Bronze sales lines whose amount, quantity and price disagree or are not positive."""
    return _bronze_check("bronze_sales_amount_check", spark, source_dir)


def bronze_birthdate_range(spark, source_dir, as_of: dt.date | None = None):
    """Distinct implausible raw birth dates."""
    return _bronze_check("bronze_birthdate_range", spark, source_dir, as_of)


def bronze_gender_mapping_profile(spark, source_dir):
    """Distinct raw ERP gender values with their cleaned label."""
    return _bronze_check("bronze_gender_mapping_profile", spark, source_dir)


def bronze_country_mapping_profile(spark, source_dir):
    """Distinct raw countries with their standardized value."""
    return _bronze_check("bronze_country_mapping_profile", spark, source_dir)


def bronze_category_whitespace(spark, source_dir):
    """Bronze category rows with padded values."""
    return _bronze_check("bronze_category_whitespace", spark, source_dir)


def bronze_category_domains(spark, source_dir):
    """Distinct category ids and maintenance flags."""
    return _bronze_check("bronze_category_domains", spark, source_dir)


def bronze_text_length_check(spark, source_dir):
    """Text values longer than the 50-character source limit, with row counts."""
    return _bronze_check("bronze_text_length_check", spark, source_dir)


def silver_customer_key_check(spark, source_dir):
    """Silver customer ids that are NULL or repeated."""
    return _silver_check("silver_customer_key_check", spark, source_dir)


def silver_customer_whitespace(spark, source_dir):
    """Silver customers with padded names or gender labels."""
    return _silver_check("silver_customer_whitespace", spark, source_dir)


def silver_customer_code_domains(spark, source_dir):
    """Distinct silver marital status and gender labels."""
    return _silver_check("silver_customer_code_domains", spark, source_dir)


def silver_product_key_check(spark, source_dir):
    """Silver product version ids that are NULL or repeated."""
    return _silver_check("silver_product_key_check", spark, source_dir)


def silver_product_whitespace(spark, source_dir):
    """Silver product names with leading or trailing spaces."""
    return _silver_check("silver_product_whitespace", spark, source_dir)


def silver_product_cost_check(spark, source_dir):
    """Silver product costs that are negative or missing."""
    return _silver_check("silver_product_cost_check", spark, source_dir)


def silver_product_line_domain(spark, source_dir):
    """Distinct silver product lines."""
    return _silver_check("silver_product_line_domain", spark, source_dir)


def silver_product_date_order(spark, source_dir):
    """Silver product versions whose derived end precedes their start."""
    return _silver_check("silver_product_date_order", spark, source_dir)


def silver_sales_orphan_customers(spark, source_dir):
    """Silver sales lines whose customer id matches no silver customer."""
    return _silver_check("silver_sales_orphan_customers", spark, source_dir)


def silver_sales_order_date_range(spark, source_dir):
    """Silver order dates outside 1900-01-01..2050-01-01."""
    return _silver_check("silver_sales_order_date_range", spark, source_dir)


def silver_sales_date_order(spark, source_dir):
    """Silver sales lines ordered after their ship or due date."""
    return _silver_check("silver_sales_date_order", spark, source_dir)


def silver_sales_amount_check(spark, source_dir):
    """Repaired silver sales lines that still fail the arithmetic audit."""
    return _silver_check("silver_sales_amount_check", spark, source_dir)


def silver_demographics_missing_key(spark, source_dir, as_of: dt.date | None = None):
    """Silver demographics rows without a customer number."""
    return _silver_check("silver_demographics_missing_key", spark, source_dir, as_of)


def silver_birthdate_range(spark, source_dir, as_of: dt.date | None = None):
    """Distinct implausible silver birth dates."""
    return _silver_check("silver_birthdate_range", spark, source_dir, as_of)


def silver_gender_domain(spark, source_dir, as_of: dt.date | None = None):
    """Distinct silver ERP gender labels."""
    return _silver_check("silver_gender_domain", spark, source_dir, as_of)


def silver_locations_missing_key(spark, source_dir):
    """Silver location rows without a customer number."""
    return _silver_check("silver_locations_missing_key", spark, source_dir)


def silver_country_domain(spark, source_dir):
    """Distinct standardized countries."""
    return _silver_check("silver_country_domain", spark, source_dir)


def silver_categories_missing(spark, source_dir):
    """Silver category rows without an id or category."""
    return _silver_check("silver_categories_missing", spark, source_dir)


def silver_category_whitespace(spark, source_dir):
    """Silver category rows with padded values."""
    return _silver_check("silver_category_whitespace", spark, source_dir)


def silver_maintenance_domain(spark, source_dir):
    """Distinct silver maintenance flags."""
    return _silver_check("silver_maintenance_domain", spark, source_dir)


def sales_unknown_products(spark, source_dir):
    """Distinct sales product numbers that match no product version, with line counts."""
    return A.unknown_sales_products(
        read_bronze(spark, source_dir, "crm_sales_details"), read_bronze(spark, source_dir, "crm_prd_info"))


def bronze_audit_suite(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Rows returned by every bronze audit.  The offending rows themselves are kept in the
    new folder ``out_dir``, by default in the checkpoint folder."""
    return _suite(spark, A.BRONZE_CHECKS, read_bronze_tables(spark, source_dir), run_date(as_of), out_dir)


def silver_quality_suite(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Rows returned by every silver quality check, kept as those of the bronze audits are.
    Checks report; they stop nothing."""
    as_of = run_date(as_of)
    return _suite(spark, A.SILVER_CHECKS, silver_tables(spark, source_dir, as_of), as_of, out_dir)


def _suite(spark, checks, tables, as_of, out_dir):
    out_dir = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/checks-{uuid.uuid4().hex}"
    counts = A.write_check_results(checks, tables, as_of, out_dir)
    return spark.createDataFrame(counts, "check_name string, result_rows bigint")
