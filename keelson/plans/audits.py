"""The bronze audit and the silver quality checks, and the suites that run them.

Every check is named and reads a dict of tables (``bronze`` or ``silver``).  Row-level
checks are :class:`~keelson.operators.quality.RowCheck` filters; a suite runs all row
checks of one table in a single scan, and keeps the offending rows of every check for
inspection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelson.functions.expressions import (
    COUNTRY_ALIASES,
    ERP_GENDER_CODES,
    decode_code,
    match_key,
    product_number,
    standardize_value,
)
from keelson.operators.joins import anti_join_keys
from keelson.operators.profile import long_text_values, profile_domain, profile_mapping
from keelson.operators.quality import (
    RowCheck,
    amount_check,
    check_primary_key,
    date_order_check,
    date_range_check,
    distinct_values_outside,
    filter_keys,
    filter_keys_from,
    int_date_check,
    negative_or_null_check,
    not_null_check,
    padded_check,
)
from keelson.sources.schemas import BRONZE_DDL, SILVER_DDL, column_names

SALES_BRONZE = tuple(column_names(BRONZE_DDL["crm_sales_details"]))
SALES_SILVER = tuple(c for c in column_names(SILVER_DDL["crm_sales_details"]) if c != "dwh_create_date")
PRODUCTS_SILVER = tuple(c for c in column_names(SILVER_DDL["crm_prd_info"]) if c != "dwh_create_date")
CATEGORY_COLUMNS = ("id", "cat", "subcat", "maintenance")

# Plausible birth dates start here in the raw data, and somewhat earlier once cleaned.
BRONZE_OLDEST_BIRTHDATE = dt.date(1924, 1, 1)
SILVER_OLDEST_BIRTHDATE = dt.date(1914, 1, 1)
ORDER_DATE_LOW = dt.date(1900, 1, 1)
ORDER_DATE_HIGH = dt.date(2050, 1, 1)


@dataclass(frozen=True)
class Check:
    """A named check over one of the layer's tables.  Either ``row`` (a filter of
    ``table``) or ``frame`` (any function of all tables and ``as_of``) is set."""

    name: str
    table: str
    row: RowCheck | None = None
    frame: Callable[[dict[str, DataFrame], dt.date], DataFrame] | None = None

    def run(self, tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
        if self.row is not None:
            return self.row.apply(tables[self.table])
        return self.frame(tables, as_of)


def _unsold(tables, _):
    products = tables["crm_prd_info"].withColumn("_num", match_key(product_number("prd_key")))
    sales_keys = tables["crm_sales_details"].select(match_key("sls_prd_key").alias("_sk"))
    out = anti_join_keys(products, "_num", sales_keys, "_sk")
    return out.select(*column_names(BRONZE_DDL["crm_prd_info"]))


def _orphans(columns):
    def run(tables, _):
        out = anti_join_keys(tables["crm_sales_details"], "sls_cust_id", tables["crm_cust_info"], "cst_id")
        return out.select(*columns)
    return run


BRONZE_CHECKS: tuple[Check, ...] = (
    Check("bronze_customer_key_check", "crm_cust_info",
          frame=lambda t, _: check_primary_key(t["crm_cust_info"], "cst_id")),
    Check("bronze_customer_whitespace", "crm_cust_info",
          row=padded_check(["cst_firstname", "cst_lastname", "cst_gndr"])),
    Check("bronze_customer_code_domains", "crm_cust_info",
          frame=lambda t, _: profile_domain(t["crm_cust_info"], ["cst_marital_status", "cst_gndr"])),
    Check("bronze_product_key_check", "crm_prd_info",
          frame=lambda t, _: check_primary_key(t["crm_prd_info"], "prd_id")),
    Check("bronze_product_whitespace", "crm_prd_info",
          row=padded_check(["prd_nm"], ["prd_id", "prd_nm"])),
    Check("bronze_product_cost_check", "crm_prd_info",
          row=negative_or_null_check("prd_cost", ["prd_id", "prd_key", "prd_cost"])),
    Check("bronze_product_line_domain", "crm_prd_info",
          frame=lambda t, _: profile_domain(t["crm_prd_info"], ["prd_line"])),
    Check("bronze_product_date_order", "crm_prd_info",
          row=date_order_check("prd_start_dt", ["prd_end_dt"])),
    Check("unsold_product_versions", "crm_prd_info", frame=_unsold),
    Check("bronze_sales_orphan_customers", "crm_sales_details", frame=_orphans(SALES_BRONZE)),
    Check("bronze_sales_bad_int_dates", "crm_sales_details",
          row=RowCheck(int_date_check("sls_order_dt").predicate,
                       ("sls_ord_num", "sls_prd_key", "sls_order_dt"))),
    Check("bronze_sales_date_order", "crm_sales_details",
          row=date_order_check("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])),
    Check("bronze_sales_amount_check", "crm_sales_details",
          row=amount_check("sls_sales", "sls_quantity", "sls_price")),
    Check("bronze_birthdate_range", "erp_cust_az12",
          frame=lambda t, as_of: distinct_values_outside(
              t["erp_cust_az12"], "bdate", BRONZE_OLDEST_BIRTHDATE, as_of)),
    Check("bronze_gender_mapping_profile", "erp_cust_az12",
          frame=lambda t, _: profile_mapping(
              t["erp_cust_az12"], "gen", lambda c: decode_code(c, ERP_GENDER_CODES),
              "gen_raw", "gen_clean")),
    Check("bronze_country_mapping_profile", "erp_loc_a101",
          frame=lambda t, _: profile_mapping(
              t["erp_loc_a101"], "cntry", lambda c: standardize_value(c, COUNTRY_ALIASES),
              "cntry_raw", "cntry_clean")),
    Check("bronze_category_whitespace", "erp_px_cat_g1v2",
          row=padded_check(["cat", "subcat", "maintenance"])),
    Check("bronze_category_domains", "erp_px_cat_g1v2",
          frame=lambda t, _: profile_domain(t["erp_px_cat_g1v2"], ["id", "maintenance"])),
    Check("bronze_text_length_check", "*",
          frame=lambda t, _: long_text_values({n: t[n] for n in BRONZE_DDL})),
)

SILVER_CHECKS: tuple[Check, ...] = (
    Check("silver_customer_key_check", "crm_cust_info",
          frame=lambda t, _: check_primary_key(t["crm_cust_info"], "cst_id")),
    Check("silver_customer_whitespace", "crm_cust_info",
          row=padded_check(["cst_firstname", "cst_lastname", "cst_gndr"],
                           ["cst_id", "cst_firstname", "cst_lastname", "cst_gndr"])),
    Check("silver_customer_code_domains", "crm_cust_info",
          frame=lambda t, _: profile_domain(t["crm_cust_info"], ["cst_marital_status", "cst_gndr"])),
    Check("silver_product_key_check", "crm_prd_info",
          frame=lambda t, _: check_primary_key(t["crm_prd_info"], "prd_id")),
    Check("silver_product_whitespace", "crm_prd_info",
          row=padded_check(["prd_nm"], ["prd_id", "prd_nm"])),
    Check("silver_product_cost_check", "crm_prd_info",
          row=negative_or_null_check("prd_cost", ["prd_id", "prd_key", "prd_cost"])),
    Check("silver_product_line_domain", "crm_prd_info",
          frame=lambda t, _: profile_domain(t["crm_prd_info"], ["prd_line"])),
    Check("silver_product_date_order", "crm_prd_info",
          row=date_order_check("prd_start_dt", ["prd_end_dt"], PRODUCTS_SILVER)),
    Check("silver_sales_orphan_customers", "crm_sales_details", frame=_orphans(SALES_SILVER)),
    Check("silver_sales_order_date_range", "crm_sales_details",
          row=date_range_check("sls_order_dt", ORDER_DATE_LOW, ORDER_DATE_HIGH,
                               ["sls_ord_num", "sls_prd_key", "sls_order_dt"])),
    Check("silver_sales_date_order", "crm_sales_details",
          row=date_order_check("sls_order_dt", ["sls_ship_dt", "sls_due_dt"], SALES_SILVER)),
    Check("silver_sales_amount_check", "crm_sales_details",
          row=amount_check("sls_sales", "sls_quantity", "sls_price")),
    Check("silver_demographics_missing_key", "erp_cust_az12",
          row=not_null_check(["cid"], ["cid", "bdate", "gen"])),
    Check("silver_birthdate_range", "erp_cust_az12",
          frame=lambda t, as_of: distinct_values_outside(
              t["erp_cust_az12"], "bdate", SILVER_OLDEST_BIRTHDATE, as_of)),
    Check("silver_gender_domain", "erp_cust_az12",
          frame=lambda t, _: profile_domain(t["erp_cust_az12"], ["gen"])),
    Check("silver_locations_missing_key", "erp_loc_a101",
          row=not_null_check(["cid"], ["cid", "cntry"])),
    Check("silver_country_domain", "erp_loc_a101",
          frame=lambda t, _: profile_domain(t["erp_loc_a101"], ["cntry"])),
    Check("silver_categories_missing", "erp_px_cat_g1v2",
          row=not_null_check(["id", "cat"], CATEGORY_COLUMNS)),
    Check("silver_category_whitespace", "erp_px_cat_g1v2",
          row=padded_check(["cat", "subcat", "maintenance"], CATEGORY_COLUMNS)),
    Check("silver_maintenance_domain", "erp_px_cat_g1v2",
          frame=lambda t, _: profile_domain(t["erp_px_cat_g1v2"], ["maintenance"])),
)

CHECKS_BY_NAME = {c.name: c for c in (*BRONZE_CHECKS, *SILVER_CHECKS)}


def bad_int_dates(bronze_sales: DataFrame, column: str = "sls_order_dt") -> DataFrame:
    """Raw integer dates in ``column`` that cannot be a date: order number, product
    and the checked value."""
    check = int_date_check(column)
    return bronze_sales.where(check.predicate()).select(
        "sls_ord_num", "sls_prd_key", F.col(column).alias("value")
    )


def customer_drilldown(bronze_customers: DataFrame, ids=None) -> DataFrame:
    """Every raw record of the chosen customer ids.  Without ``ids``, the ids that
    occur more than once are chosen, by a semi join computed in Spark."""
    if ids is not None:
        return filter_keys(bronze_customers, "cst_id", ids)
    duplicated = check_primary_key(bronze_customers, "cst_id").where(F.col("cst_id").isNotNull())
    return filter_keys_from(bronze_customers, "cst_id", duplicated, "cst_id")


def unknown_sales_products(bronze_sales: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Distinct non-NULL product numbers of sales lines that match no product version
    (ignoring case and trailing spaces), with the number of lines carrying each.
    Lines are counted per exact text first (combined map-side), so only distinct
    numbers reach the anti join."""
    per_key = (
        bronze_sales.where(F.col("sls_prd_key").isNotNull())
        .groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("_sk", match_key("sls_prd_key"))
    )
    numbers = bronze_products.select(match_key(product_number("prd_key")).alias("_pn")).where(
        F.col("_pn").isNotNull()).distinct()
    return per_key.join(numbers, F.col("_sk") == F.col("_pn"), "left_anti").select("sls_prd_key", "lines")


def write_check_results(
    checks, tables: Mapping[str, DataFrame], as_of: dt.date, out_dir: str
) -> list[tuple[str, int]]:
    """Writes the offending rows of all checks to the new folder ``out_dir`` and returns the
    number of rows of each check, counted during the writes.

    Row checks of one table share a single scan of it: whole rows go to
    ``{table}/check_name=...``.  Every other check's result goes to ``{check_name}``.
    """
    out_dir, counts, by_table = out_dir.rstrip("/"), {}, {}
    for c in checks:
        if c.row is not None:
            by_table.setdefault(c.table, {})[c.name] = F.coalesce(c.row.predicate(), F.lit(False))
            continue
        seen = Observation(c.name)
        c.run(tables, as_of).observe(seen, F.count(F.lit(1)).alias(c.name)).write.parquet(f"{out_dir}/{c.name}")
        counts |= seen.get
    for table, failed in by_table.items():
        seen = Observation(table)
        names = F.array_compact(F.array(*[F.when(bad, name) for name, bad in failed.items()]))
        rows = tables[table].where(reduce(or_, failed.values())).withColumn("check_name", F.explode(names))
        rows = rows.observe(seen, *[F.count(F.when(F.col("check_name") == name, 1)).alias(name) for name in failed])
        rows.write.partitionBy("check_name").parquet(f"{out_dir}/{table}")
        counts |= seen.get
    return [(c.name, int(counts[c.name])) for c in checks]
