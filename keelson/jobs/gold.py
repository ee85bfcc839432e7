"""Gold jobs: the star schema, its reports and its join reviews, from bronze tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from keelson.jobs.common import silver_tables
from keelson.plans import gold as G
from keelson.plans import reports as R
from keelson.functions.expressions import remove_chars, strip_prefix
from keelson.session import materialize
from keelson.sources.tables import read_bronze_tables


def _silver(spark, source_dir, as_of, loaded_at):
    return silver_tables(spark, source_dir, as_of, loaded_at)


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customer dimension across CRM and ERP, keyed in customer id order."""
    s = _silver(spark, source_dir, as_of, None)
    return G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension of current versions with category, keyed by start and number."""
    s = _silver(spark, source_dir, None, None)
    return G.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def _dimension_rows(s) -> tuple[DataFrame, DataFrame]:
    """Products and customers without keys.  They are stored first: Spark then knows their
    real size, and a small one spares the sales lines a shuffle."""
    return (
        materialize(G.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"])),
        materialize(G.customer_rows(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])),
    )


def sales_lines(spark, source_dir, as_of=None) -> DataFrame:
    """Sales lines with the attributes of their product and customer."""
    s = _silver(spark, source_dir, as_of, None)
    return G.sales_with_dimensions(s["crm_sales_details"], *_dimension_rows(s))


def _keyed_sales_lines(spark, source_dir, as_of=None) -> DataFrame:
    """The same with customer keys, for reports that return them."""
    s = _silver(spark, source_dir, as_of, None)
    products = materialize(G.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]))
    customers = G.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return G.sales_with_dimensions(s["crm_sales_details"], products, customers)


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every cleaned sales line with product and customer surrogate keys."""
    return G.build_star(_silver(spark, source_dir, as_of, None))["fact_sales"]


def fact_sales_unresolved_keys(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Cleaned sales lines whose product or customer has no current dimension row."""
    s = _silver(spark, source_dir, as_of, None)
    return G.unresolved_sales_keys(s["crm_sales_details"], *_dimension_rows(s))


def current_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of current products in each category of the product dimension."""
    s = _silver(spark, source_dir, None, None)
    return R.products_per_category(G.product_rows(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def revenue_by_country_category(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Revenue, quantity and lines by customer country and product category."""
    return R.revenue_by_country_category(sales_lines(spark, source_dir, as_of))


def monthly_sales_by_product_line(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Monthly revenue, quantity and distinct orders per product line."""
    return R.monthly_sales_by_product_line(sales_lines(spark, source_dir, as_of))


def top_customers_by_revenue(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, n: int = 100
) -> DataFrame:
    """The top ``n`` customers by total sales amount."""
    return R.top_customers_by_revenue(_keyed_sales_lines(spark, source_dir, as_of), n)


def customer_join_fanout(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customer ids that multiply when joined to ERP demographics and locations."""
    s = _silver(spark, source_dir, as_of, None)
    joined = G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return R.customer_fanout(joined)


def product_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product numbers that multiply when current products join their categories."""
    s = _silver(spark, source_dir, None, None)
    return R.product_fanout(G.current_products_with_category(s["crm_prd_info"], s["erp_px_cat_g1v2"]))


def gender_reconciliation(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct CRM and ERP gender pairs with the resolved dimension gender."""
    s = _silver(spark, source_dir, as_of, None)
    joined = G.customers_with_erp(s["crm_cust_info"], s["erp_cust_az12"], None)
    return R.gender_reconciliation(joined)


def customer_order_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """First and last order, distinct orders, lines and revenue per customer."""
    return R.customer_order_summary(_keyed_sales_lines(spark, source_dir, as_of))


def monthly_sales_by_country(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Monthly revenue and distinct customers by customer country."""
    return R.monthly_sales_by_country(sales_lines(spark, source_dir, as_of))


def product_version_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the product version that was valid on the order date."""
    s = _silver(spark, source_dir, None, None)
    return R.product_version_sales(s["crm_sales_details"], s["crm_prd_info"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each month's first orders come back, and what they spend."""
    return R.customer_cohort_retention(_silver(spark, source_dir, None, None)["crm_sales_details"])


def unmatched_customer_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer numbers missing from the CRM, the ERP demographics or the ERP locations."""
    raw = read_bronze_tables(spark, source_dir, ("crm_cust_info", "erp_cust_az12", "erp_loc_a101"))
    return R.unmatched_customer_numbers(
        raw["crm_cust_info"],
        raw["erp_cust_az12"].withColumn("cid", strip_prefix("cid", "NAS")),
        raw["erp_loc_a101"].withColumn("cid", remove_chars("cid", "-")),
    )
