"""Fixed schemas of the warehouse layers.  Every column is nullable; no key is enforced."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType,
    "int": IntegerType,
    "string": StringType,
    "date": DateType,
    "timestamp_ntz": TimestampNTZType,
}

BRONZE_DDL = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# Load order of the source extracts: CRM first, then ERP.
BRONZE_TABLES = tuple(BRONZE_DDL)

SILVER_DDL = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, "
        "dwh_create_date timestamp_ntz"
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_date timestamp_ntz"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date timestamp_ntz",
    "erp_loc_a101": "cid string, cntry string, dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": (
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    ),
}

GOLD_DDL = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"
    ),
}

# The longest text the source systems accept (NVARCHAR(50)).
MAX_TEXT_LENGTH = 50


def schema_of(ddl: str) -> StructType:
    """The all-nullable schema of a ``name type, ...`` column list (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name](), True))
    return StructType(fields)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in schema_of(ddl).fields]
