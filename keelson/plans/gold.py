"""Gold layer: a star schema of two dimensions and one fact, built from silver.

Surrogate keys are gapless 1..N in a documented order.  Ties in that order are broken
by every remaining output column (ascending, NULLs first) so a rebuild from the same
silver snapshot yields the same keys, and a hot leading key still spreads across
several range partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.expressions import match_key, prefer_source
from keelson.operators.joins import join_lookup
from keelson.operators.model import assign_surrogate_key
from keelson.session import materialize

DIM_CUSTOMER_COLUMNS = (
    "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)
DIM_PRODUCT_COLUMNS = (
    "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
)
FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
)


def _asc(names) -> list[Column]:
    return [F.col(n).asc_nulls_first() for n in names]


def customers_with_erp(customers: DataFrame, demographics: DataFrame, locations: DataFrame | None) -> DataFrame:
    """Silver customers left-joined to every matching demographics row and (when given)
    every matching location row; text keys match ignoring case and trailing spaces.
    Unmatched customers keep one row; repeated matches multiply rows."""
    c = customers.withColumn("_ck", match_key("cst_key"))
    d = demographics.select(
        match_key("cid").alias("_dk"), F.col("bdate"), F.col("gen").alias("erp_gen")
    )
    joined = c.join(d, F.col("_ck") == F.col("_dk"), "left")
    if locations is not None:
        loc = locations.select(match_key("cid").alias("_lk"), F.col("cntry"))
        joined = joined.join(loc, F.col("_ck") == F.col("_lk"), "left")
    return joined


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """One customer view across CRM and ERP, the customer dimension without its key.
    ``country`` is NULL without a location row; gender prefers CRM, then ERP."""
    return customers_with_erp(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """:func:`customer_rows`, keyed 1..N in ``customer_id`` order."""
    rows = customer_rows(customers, demographics, locations)
    return assign_surrogate_key(rows, _asc(DIM_CUSTOMER_COLUMNS), "customer_key")


def current_products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open end date) left-joined to every matching category
    row; ids match ignoring case and trailing spaces."""
    current = products.where(F.col("prd_end_dt").isNull()).withColumn("_pk", match_key("cat_id"))
    cats = categories.select(
        match_key("id").alias("_ck"), "cat", "subcat", F.col("maintenance").alias("_maint")
    )
    return current.join(cats, F.col("_pk") == F.col("_ck"), "left")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current products with their category, the product dimension without its key."""
    return current_products_with_category(products, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("_maint").alias("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """:func:`product_rows`, keyed 1..N by (start date, product number)."""
    order = ["start_date", "product_number"] + [
        c for c in DIM_PRODUCT_COLUMNS if c not in ("start_date", "product_number")
    ]
    return assign_surrogate_key(product_rows(products, categories), _asc(order), "product_key")


def sales_with_dimensions(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every silver sales line with the matching rows' attributes that reports need, and
    their surrogate keys where ``products`` and ``customers`` have them.  A miss keeps the
    line with NULLs; several matches multiply it."""
    prod = products.select(
        match_key("product_number").alias("_dpk"),
        *[c for c in ("product_key", "product_id", "category", "product_line") if c in products.columns],
    )
    cust = customers.select(
        F.col("customer_id").alias("_dck"),
        *[c for c in ("customer_key", "customer_id", "customer_number", "country") if c in customers.columns],
    )
    joined = join_lookup(sales, prod, match_key("sls_prd_key") == F.col("_dpk"))
    joined = join_lookup(joined, cust, F.col("sls_cust_id") == F.col("_dck"))
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *prod.columns[1:],
        *cust.columns[1:],
    )


def fact_sales(sales: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Every silver sales line with the keys of its current product and customer."""
    return sales_with_dimensions(sales, products_dim, customers_dim).select(*FACT_COLUMNS)


def unresolved_sales_keys(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines (repeats included, each once) whose product or customer has
    no current dimension row; ``missing`` is 'product', 'customer' or 'both'.
    Matching is against the distinct dimension keys, so nothing multiplies."""
    pk = products.select(match_key("product_number").alias("_dpk")).distinct()
    ck = customers.select(F.col("customer_id").alias("_dck")).distinct()
    lines = join_lookup(sales, pk, match_key("sls_prd_key") == F.col("_dpk"))
    lines = join_lookup(lines, ck, F.col("sls_cust_id") == F.col("_dck"))
    no_p, no_c = F.col("_dpk").isNull(), F.col("_dck").isNull()
    missing = F.when(no_p & no_c, "both").when(no_p, "product").when(no_c, "customer")
    return lines.where(no_p | no_c).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        missing.alias("missing"),
    )


def build_star(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables from one silver snapshot.  Key assignment materializes
    each dimension once, so fact keys always point into exactly these rows."""
    dc = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    dp = dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    return {"dim_customers": dc, "dim_products": dp, "fact_sales": fact_sales(silver["crm_sales_details"], dp, dc)}


def build_star_with_ids(silver: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The star, and its fact with the product and customer ids behind the keys.  The fact's
    lines are joined and stored once for both, as each join with a large dimension shuffles
    every line."""
    star = build_star(silver)
    lines = sales_with_dimensions(silver["crm_sales_details"], star["dim_products"], star["dim_customers"])
    lines = materialize(lines.select(*FACT_COLUMNS, "product_id", "customer_id"))
    return star | {"fact_sales": lines.select(*FACT_COLUMNS)}, lines
