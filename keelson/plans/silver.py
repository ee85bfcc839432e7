"""Silver layer: cleaned, conformed copies of the six bronze tables.

Each function takes a bronze DataFrame and returns its silver DataFrame lazily.  Only
customers (dedup aggregate on ``cst_id``) and products (validity window on the raw
key) shuffle; the other four are single-pass projections with no exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.expressions import (
    COUNTRY_ALIASES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    category_id,
    decode_code,
    int_to_date,
    product_number,
    remove_chars,
    repaired_amount,
    repaired_price,
    standardize_value,
    strip_prefix,
)
from keelson.operators.model import latest_per_key, with_next_value


def load_stamp(loaded_at: dt.datetime) -> Column:
    """The run's load timestamp as a literal, so every row of a run carries the same value."""
    return F.lit(loaded_at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz").alias("dwh_create_date")


def customer_attributes() -> list[Column]:
    """What the CRM says about a customer, cleaned: number, names, marital status, gender."""
    return [
        F.col("cst_key"),
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_code("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_code("cst_gndr", CRM_GENDER_CODES).alias("cst_gndr"),
    ]


def clean_customers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One latest record per non-NULL ``cst_id`` (NULL dates rank lowest), names trimmed,
    marital status and gender codes decoded; ``cst_key`` untouched."""
    latest = latest_per_key(raw, "cst_id", "cst_create_date")
    return latest.select(
        "cst_id",
        *customer_attributes(),
        "cst_create_date",
        load_stamp(loaded_at),
    )


def clean_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Every product version kept: key split into category id and product number, NULL
    cost defaulted to 0, line decoded, and validity rebuilt from the next start.

    The next start is found per *raw* key, before the key is split, without a
    per-key window (see :func:`~keelson.operators.model.with_next_value`)."""
    with_next = with_next_value(raw, "prd_key", ["prd_start_dt", "prd_id"], "prd_start_dt", "_next_start")
    return with_next.select(
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_code("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.date_sub(F.col("_next_start").cast("date"), 1).alias("prd_end_dt"),
        load_stamp(loaded_at),
    )


def clean_sales(raw: DataFrame, loaded_at: dt.datetime, keep=()) -> DataFrame:
    """Every sales line kept: integer dates parsed, amount and price repaired.  Both
    repairs read the raw columns, so they are computed in one projection.  Columns
    named in ``keep`` are passed through first.

    An amount or price beyond the int range stops the load.  That relies on ANSI mode,
    which is Spark's default, so a session without it is refused."""
    if raw.sparkSession.conf.get("spark.sql.ansi.enabled") != "true":
        raise ValueError("cleaning sales needs spark.sql.ansi.enabled: amounts could wrap around unnoticed")
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repaired_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        load_stamp(loaded_at),
    )


def clean_demographics(raw: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """Customer number without its ``NAS`` prefix, birth dates after ``as_of`` nulled,
    gender decoded; no deduplication."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        F.when(F.col("bdate") <= F.lit(as_of), F.col("bdate")).alias("bdate"),
        decode_code("gen", ERP_GENDER_CODES).alias("gen"),
        load_stamp(loaded_at),
    )


def clean_locations(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Customer number without hyphens and a standardized country; no deduplication."""
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        standardize_value("cntry", COUNTRY_ALIASES).alias("cntry"),
        load_stamp(loaded_at),
    )


def clean_categories(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """The category lookup copied unchanged, padding and NULLs included."""
    return raw.select("id", "cat", "subcat", "maintenance", load_stamp(loaded_at))


def clean_table(name: str, bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """The silver table of the bronze table ``name``."""
    if name == "crm_cust_info":
        return clean_customers(bronze, loaded_at)
    if name == "crm_prd_info":
        return clean_products(bronze, loaded_at)
    if name == "crm_sales_details":
        return clean_sales(bronze, loaded_at)
    if name == "erp_cust_az12":
        return clean_demographics(bronze, as_of, loaded_at)
    if name == "erp_loc_a101":
        return clean_locations(bronze, loaded_at)
    if name == "erp_px_cat_g1v2":
        return clean_categories(bronze, loaded_at)
    raise KeyError(name)


def product_history(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Version history of chosen raw product keys (exact text) with the end date the
    silver rule derives.  ``keys`` holds one column ``prd_key``.  The next start is
    computed after the semi join, so only the chosen keys are sorted."""
    chosen = raw.join(
        keys.select(F.col("prd_key").alias("_k")).distinct(),
        F.col("prd_key") == F.col("_k"),
        "left_semi",
    )
    with_next = with_next_value(chosen, "prd_key", ["prd_start_dt", "prd_id"], "prd_start_dt", "_next_start")
    return with_next.select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
        F.date_sub(F.col("_next_start").cast("date"), 1).alias("derived_end_dt"),
    )
