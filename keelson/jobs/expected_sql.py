"""Expected SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

The bronze tables are expected as views under their own names.  ``:as_of`` and
``:loaded_at`` stand for the run date and load timestamp; :func:`render` fills them.
Every ordering states NULLS FIRST, the order Spark uses for ascending sorts, and the
surrogate-key orderings list the same tie-breakers as the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from keelson.sources.schemas import BRONZE_DDL, schema_of

# ---------------------------------------------------------------- silver snapshot

SILVER_CUSTOMERS = """silver_customers AS (
  SELECT cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
      ELSE 'n/a' END AS cst_marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
      ELSE 'n/a' END AS cst_gndr,
    cst_create_date,
    :loaded_at AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
        cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
        cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL)
  WHERE rn = 1)"""

SILVER_PRODUCTS = """silver_products AS (
  SELECT prd_id,
    replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
    substr(prd_key, 7) AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
      WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Total Sales' ELSE 'n/a' END AS prd_line,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(lead(prd_start_dt) OVER (
      PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS DATE) - 1
      AS prd_end_dt,
    :loaded_at AS dwh_create_date
  FROM crm_prd_info)"""


def _int_date(c: str) -> str:
    return (
        f"CASE WHEN {c} <> 0 AND length(CAST({c} AS VARCHAR)) = 8 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END AS {c}"
    )


SILVER_SALES = f"""silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    {_int_date('sls_order_dt')},
    {_int_date('sls_ship_dt')},
    {_int_date('sls_due_dt')},
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
           OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
         THEN CAST(CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS INTEGER)
         ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(CAST(sls_sales AS BIGINT) // nullif(CAST(sls_quantity AS BIGINT), 0) AS INTEGER)
         ELSE sls_price END AS sls_price,
    :loaded_at AS dwh_create_date
  FROM crm_sales_details)"""

SILVER_DEMOGRAPHICS = """silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= :as_of THEN bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
    :loaded_at AS dwh_create_date
  FROM erp_cust_az12)"""

COUNTRY_RULE = """CASE WHEN trim({c}, ' ') IS NULL OR trim({c}, ' ') = '' THEN 'n/a'
         WHEN upper(trim({c}, ' ')) = 'DE' THEN 'Germany'
         WHEN upper(trim({c}, ' ')) IN ('US', 'USA') THEN 'United States'
         ELSE trim({c}, ' ') END"""

GENDER_RULE = """CASE WHEN upper(trim({c}, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim({c}, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END"""

SILVER_LOCATIONS = f"""silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
    {COUNTRY_RULE.format(c='cntry')} AS cntry,
    :loaded_at AS dwh_create_date
  FROM erp_loc_a101)"""

SILVER_CATEGORIES = """silver_categories AS (
  SELECT id, cat, subcat, maintenance, :loaded_at AS dwh_create_date FROM erp_px_cat_g1v2)"""

SILVER = [
    SILVER_CUSTOMERS, SILVER_PRODUCTS, SILVER_SALES,
    SILVER_DEMOGRAPHICS, SILVER_LOCATIONS, SILVER_CATEGORIES,
]

# ---------------------------------------------------------------- gold

CUSTOMERS_WITH_ERP = """customers_with_erp AS (
  SELECT c.*, d.bdate, d.gen AS erp_gen, l.cntry
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))"""

DIM_CUSTOMERS = """dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
      first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST,
      marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
      create_date NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM (
    SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
      cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
      CASE WHEN cst_gndr <> 'n/a' THEN cst_gndr ELSE coalesce(erp_gen, 'n/a') END AS gender,
      bdate AS birthdate, cst_create_date AS create_date
    FROM customers_with_erp))"""

PRODUCTS_WITH_CATEGORY = """products_with_category AS (
  SELECT p.*, k.cat, k.subcat, k.maintenance AS cat_maintenance
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(k.id, ' '))
  WHERE p.prd_end_dt IS NULL)"""

DIM_PRODUCTS = """dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
      product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
      category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST,
      cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key, *
  FROM (
    SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
      cat_id AS category_id, cat AS category, subcat AS subcategory,
      cat_maintenance AS maintenance, prd_cost AS cost, prd_line AS product_line,
      prd_start_dt AS start_date
    FROM products_with_category))"""

FACT_SALES = """fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
    s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
    s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id)"""

STAR = [*SILVER, CUSTOMERS_WITH_ERP, DIM_CUSTOMERS, PRODUCTS_WITH_CATEGORY, DIM_PRODUCTS, FACT_SALES]


def combine(ctes, query: str) -> str:
    """A query over the named subqueries ``ctes``."""
    return "WITH " + ",\n".join(ctes) + "\n" + query


SILVER_CUSTOMERS_SQL = combine(SILVER, "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = combine(SILVER, "SELECT * FROM silver_products")
SILVER_SALES_SQL = combine(SILVER, "SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS_SQL = combine(SILVER, "SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = combine(SILVER, "SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = combine(SILVER, "SELECT * FROM silver_categories")

DIM_CUSTOMERS_SQL = combine(STAR, "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = combine(STAR, "SELECT * FROM dim_products")
FACT_SALES_SQL = combine(STAR, "SELECT * FROM fact_sales")

FACT_SALES_UNRESOLVED_KEYS_SQL = combine(STAR, """
SELECT order_number, product_number, customer_id,
  CASE WHEN np AND nc THEN 'both' WHEN np THEN 'product' ELSE 'customer' END AS missing
FROM (
  SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
    NOT EXISTS (SELECT 1 FROM dim_products p
                WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))) AS np,
    (s.sls_cust_id IS NULL OR NOT EXISTS (
       SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)) AS nc
  FROM silver_sales s)
WHERE np OR nc""")

CURRENT_PRODUCTS_PER_CATEGORY_SQL = combine(STAR, """
SELECT category, count(*) AS product_count FROM dim_products GROUP BY category""")

REVENUE_BY_COUNTRY_CATEGORY_SQL = combine(STAR, """
SELECT c.country, p.category,
  CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
  CAST(sum(f.quantity) AS BIGINT) AS quantity,
  count(*) AS lines
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY c.country, p.category""")

MONTHLY_SALES_BY_PRODUCT_LINE_SQL = combine(STAR, """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_line,
  CAST(sum(f.sales_amount) AS BIGINT) AS revenue,
  CAST(sum(f.quantity) AS BIGINT) AS quantity,
  count(DISTINCT f.order_number) AS orders
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2""")

TOP_CUSTOMERS_BY_REVENUE_SQL = combine(STAR, """
SELECT CAST(row_number() OVER (ORDER BY a.revenue DESC, c.customer_id NULLS FIRST, a.customer_key)
         AS INTEGER) AS rank,
  a.customer_key, c.customer_id, c.customer_number, c.country, a.revenue, a.lines
FROM (
  SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS revenue, count(*) AS lines
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key) a
JOIN dim_customers c ON a.customer_key = c.customer_key
ORDER BY rank
LIMIT 100""")

CUSTOMER_ORDER_SUMMARY_SQL = combine(STAR, """
SELECT f.customer_key, c.customer_id, c.customer_number,
  min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
  count(DISTINCT f.order_number) AS orders, count(*) AS lines,
  CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS revenue
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.customer_id, c.customer_number""")

SALES_UNKNOWN_PRODUCTS_SQL = """
SELECT sls_prd_key, count(*) AS lines FROM crm_sales_details s
WHERE sls_prd_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM crm_prd_info p
  WHERE upper(rtrim(substr(p.prd_key, 7), ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY sls_prd_key"""

CUSTOMER_JOIN_FANOUT_SQL = combine(STAR, """
SELECT cst_id, count(*) AS row_count FROM customers_with_erp GROUP BY cst_id HAVING count(*) > 1""")

PRODUCT_JOIN_FANOUT_SQL = combine(STAR, """
SELECT prd_key, count(*) AS row_count FROM products_with_category GROUP BY prd_key HAVING count(*) > 1""")

GENDER_RECONCILIATION_SQL = combine(SILVER, """
SELECT crm_gender, erp_gender,
  CASE WHEN crm_gender <> 'n/a' THEN crm_gender ELSE coalesce(erp_gender, 'n/a') END AS gender
FROM (
  SELECT DISTINCT c.cst_gndr AS crm_gender, d.gen AS erp_gender
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
ORDER BY crm_gender NULLS FIRST, erp_gender NULLS FIRST""")

LAYER_ROW_RECONCILIATION_SQL = combine(SILVER, "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS bronze_rows, "
    f"(SELECT count(*) FROM {s}) AS silver_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM {s}) AS dropped"
    for t, s in [
        ("crm_cust_info", "silver_customers"), ("crm_prd_info", "silver_products"),
        ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
        ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories"),
    ]
))

PRODUCT_HISTORY_DRILLDOWN_SQL = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
  CAST(lead(prd_start_dt) OVER (
    PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS DATE) - 1
    AS derived_end_dt
FROM crm_prd_info
WHERE prd_key IN (SELECT prd_key FROM crm_prd_info WHERE prd_key IS NOT NULL
                  GROUP BY prd_key HAVING count(*) > 1)"""

# ---------------------------------------------------------------- checks


def _padded(*cols: str) -> str:
    return " OR ".join(f"({c} LIKE ' %' OR {c} LIKE '% ')" for c in cols)


def _domain(table: str, *cols: str) -> str:
    return "\nUNION\n".join(
        f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}" for c in cols
    )


def _key_check(table: str, key: str) -> str:
    return (
        f"SELECT {key}, count(*) AS row_count FROM {table} GROUP BY {key} "
        f"HAVING count(*) > 1 OR {key} IS NULL"
    )


SALES_BRONZE_COLS = (
    "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, "
    "sls_sales, sls_quantity, sls_price"
)


def _amount_check(table: str) -> str:
    return f"""SELECT sls_sales, sls_quantity, sls_price FROM {table}
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST"""


def _long_text() -> str:
    parts = []
    for table, ddl in BRONZE_DDL.items():
        for f in schema_of(ddl).fields:
            if f.dataType.simpleString() == "string":
                parts.append(
                    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, "
                    f"length({f.name}) AS length, count(*) AS rows FROM {table} "
                    f"WHERE length({f.name}) > 50 GROUP BY {f.name}"
                )
    return "\nUNION ALL\n".join(parts)


BRONZE_CHECK_SQL = {
    "bronze_customer_key_check": _key_check("crm_cust_info", "cst_id"),
    "bronze_customer_whitespace": "SELECT * FROM crm_cust_info WHERE "
    + _padded("cst_firstname", "cst_lastname", "cst_gndr"),
    "bronze_customer_code_domains": _domain("crm_cust_info", "cst_marital_status", "cst_gndr"),
    "bronze_product_key_check": _key_check("crm_prd_info", "prd_id"),
    "bronze_product_whitespace": "SELECT prd_id, prd_nm FROM crm_prd_info WHERE " + _padded("prd_nm"),
    "bronze_product_cost_check": (
        "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"
    ),
    "bronze_product_line_domain": _domain("crm_prd_info", "prd_line"),
    "bronze_product_date_order": "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt",
    "unsold_product_versions": """SELECT * FROM crm_prd_info p
WHERE p.prd_key IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM crm_sales_details s WHERE s.sls_prd_key IS NOT NULL
    AND upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(substr(p.prd_key, 7), ' ')))""",
    "bronze_sales_orphan_customers": """SELECT * FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id)""",
    "bronze_sales_bad_int_dates": """SELECT sls_ord_num, sls_prd_key, sls_order_dt AS value
FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
   OR sls_order_dt < 19000101 OR sls_order_dt > 20500101""",
    "bronze_sales_date_order": """SELECT * FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""",
    "bronze_sales_amount_check": _amount_check("crm_sales_details"),
    "bronze_birthdate_range": """SELECT DISTINCT bdate FROM erp_cust_az12
WHERE bdate < DATE '1924-01-01' OR bdate > :as_of""",
    "bronze_gender_mapping_profile": f"""SELECT gen AS gen_raw, {GENDER_RULE.format(c='gen')} AS gen_clean
FROM (SELECT DISTINCT gen FROM erp_cust_az12) ORDER BY gen_clean NULLS FIRST, gen_raw NULLS FIRST""",
    "bronze_country_mapping_profile": f"""SELECT cntry AS cntry_raw, {COUNTRY_RULE.format(c='cntry')} AS cntry_clean
FROM (SELECT DISTINCT cntry FROM erp_loc_a101) ORDER BY cntry_clean NULLS FIRST, cntry_raw NULLS FIRST""",
    "bronze_category_whitespace": "SELECT * FROM erp_px_cat_g1v2 WHERE "
    + _padded("cat", "subcat", "maintenance"),
    "bronze_category_domains": _domain("erp_px_cat_g1v2", "id", "maintenance"),
    "bronze_text_length_check": _long_text(),
}

SALES_SILVER_COLS = SALES_BRONZE_COLS
PRODUCTS_SILVER_COLS = "prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt"

SILVER_CHECK_SQL = {
    "silver_customer_key_check": _key_check("silver_customers", "cst_id"),
    "silver_customer_whitespace": "SELECT cst_id, cst_firstname, cst_lastname, cst_gndr "
    "FROM silver_customers WHERE " + _padded("cst_firstname", "cst_lastname", "cst_gndr"),
    "silver_customer_code_domains": _domain("silver_customers", "cst_marital_status", "cst_gndr"),
    "silver_product_key_check": _key_check("silver_products", "prd_id"),
    "silver_product_whitespace": "SELECT prd_id, prd_nm FROM silver_products WHERE " + _padded("prd_nm"),
    "silver_product_cost_check": (
        "SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0"
    ),
    "silver_product_line_domain": _domain("silver_products", "prd_line"),
    "silver_product_date_order": f"SELECT {PRODUCTS_SILVER_COLS} FROM silver_products "
    "WHERE prd_end_dt < prd_start_dt",
    "silver_sales_orphan_customers": f"""SELECT {SALES_SILVER_COLS} FROM silver_sales s
WHERE s.sls_cust_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)""",
    "silver_sales_order_date_range": """SELECT sls_ord_num, sls_prd_key, sls_order_dt FROM silver_sales
WHERE sls_order_dt < DATE '1900-01-01' OR sls_order_dt > DATE '2050-01-01'""",
    "silver_sales_date_order": f"""SELECT {SALES_SILVER_COLS} FROM silver_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""",
    "silver_sales_amount_check": _amount_check("silver_sales"),
    "silver_demographics_missing_key": "SELECT cid, bdate, gen FROM silver_demographics WHERE cid IS NULL",
    "silver_birthdate_range": """SELECT DISTINCT bdate FROM silver_demographics
WHERE bdate < DATE '1914-01-01' OR bdate > :as_of""",
    "silver_gender_domain": _domain("silver_demographics", "gen"),
    "silver_locations_missing_key": "SELECT cid, cntry FROM silver_locations WHERE cid IS NULL",
    "silver_country_domain": _domain("silver_locations", "cntry"),
    "silver_categories_missing": """SELECT id, cat, subcat, maintenance FROM silver_categories
WHERE id IS NULL OR cat IS NULL""",
    "silver_category_whitespace": "SELECT id, cat, subcat, maintenance FROM silver_categories WHERE "
    + _padded("cat", "subcat", "maintenance"),
    "silver_maintenance_domain": _domain("silver_categories", "maintenance"),
}

BRONZE_CUSTOMER_DRILLDOWN_SQL = """SELECT * FROM crm_cust_info
WHERE cst_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
                 GROUP BY cst_id HAVING count(*) > 1)"""


def _suite(checks: dict[str, str], ctes) -> str:
    body = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS result_rows"
        for name, sql in checks.items()
    )
    return combine(ctes, body) if ctes else body


BRONZE_AUDIT_SUITE_SQL = _suite(BRONZE_CHECK_SQL, None)
SILVER_QUALITY_SUITE_SQL = _suite(SILVER_CHECK_SQL, SILVER)


def _profile() -> str:
    parts = []
    for table, ddl in BRONZE_DDL.items():
        for f in schema_of(ddl).fields:
            t = f.dataType.simpleString()
            if t == "date":
                fmt = "strftime({x}, '%Y-%m-%d')"
            elif t.startswith("timestamp"):
                fmt = "strftime({x}, '%Y-%m-%d %H:%M:%S')"
            else:
                fmt = "CAST({x} AS VARCHAR)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) - count({f.name}) AS nulls, count(DISTINCT {f.name}) AS distinct_values, "
                f"{fmt.format(x='min(' + f.name + ')')} AS min_value, "
                f"{fmt.format(x='max(' + f.name + ')')} AS max_value FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile()

# ---------------------------------------------------------------- delta files

_HEADER = (
    "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,"
    "sls_sales,sls_quantity,sls_price"
)


def _num_ok(i: int, t: str) -> str:
    return f"(f[{i}] = '' OR (regexp_full_match(f[{i}], '-?[0-9]+') AND TRY_CAST(f[{i}] AS {t}) IS NOT NULL))"


CLASSIFIED_LINES = f"""classified_lines AS (
  SELECT file_name, line_no, line, f,
    CASE WHEN len(f) <> 9 THEN 'field_count'
         WHEN NOT ({' AND '.join([_num_ok(3, 'BIGINT')] + [_num_ok(i, 'INTEGER') for i in range(4, 10)])})
           THEN 'bad_number'
         WHEN length(f[1]) > 50 OR length(f[2]) > 50 THEN 'too_long' END AS reason
  FROM (
    SELECT file_name, line_no, line, string_split(t, ',') AS f
    FROM (
      SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
      FROM sales_extract_lines)
    WHERE t <> '' AND t <> '{_HEADER}'))"""

ACCEPTED_LINES = """accepted_lines AS (
  SELECT file_name, line_no,
    nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key,
    CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
    CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt,
    CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt,
    CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt,
    CAST(nullif(f[7], '') AS INTEGER) AS sls_sales,
    CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity,
    CAST(nullif(f[9], '') AS INTEGER) AS sls_price
  FROM classified_lines WHERE reason IS NULL)"""

INGEST_SALES_EXTRACTS_SQL = combine([CLASSIFIED_LINES, ACCEPTED_LINES], "SELECT * FROM accepted_lines")
SALES_EXTRACT_REJECTS_SQL = combine(
    [CLASSIFIED_LINES], "SELECT file_name, line_no, line, reason FROM classified_lines WHERE reason IS NOT NULL"
)

_DELTA_SALES = SILVER_SALES.replace("silver_sales AS (", "delta_sales AS (").replace(
    "SELECT sls_ord_num,", "SELECT file_name, line_no, sls_ord_num,").replace(
    "FROM crm_sales_details)", "FROM accepted_lines WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)")

INCREMENTAL_SALES_MERGE_SQL = combine([SILVER_SALES, CLASSIFIED_LINES, ACCEPTED_LINES, _DELTA_SALES], """
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sls_ord_num, sls_prd_key
      ORDER BY try_strptime(regexp_extract(file_name, '(\\d{8})', 1), '%Y%m%d') DESC NULLS LAST,
               file_name DESC, line_no DESC) AS rn
    FROM delta_sales)
  WHERE rn = 1)
SELECT * FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.sls_ord_num = s.sls_ord_num AND l.sls_prd_key = s.sls_prd_key)
UNION ALL
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
  sls_sales, sls_quantity, sls_price, dwh_create_date FROM latest""".replace("\n, latest", ", latest", 1))

EXPECTED_SQL: dict[str, str] = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "fact_sales_unresolved_keys": FACT_SALES_UNRESOLVED_KEYS_SQL,
    "current_products_per_category": CURRENT_PRODUCTS_PER_CATEGORY_SQL,
    "revenue_by_country_category": REVENUE_BY_COUNTRY_CATEGORY_SQL,
    "monthly_sales_by_product_line": MONTHLY_SALES_BY_PRODUCT_LINE_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "customer_join_fanout": CUSTOMER_JOIN_FANOUT_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "sales_unknown_products": SALES_UNKNOWN_PRODUCTS_SQL,
    "product_join_fanout": PRODUCT_JOIN_FANOUT_SQL,
    "gender_reconciliation": GENDER_RECONCILIATION_SQL,
    "layer_row_reconciliation": LAYER_ROW_RECONCILIATION_SQL,
    "product_history_drilldown": PRODUCT_HISTORY_DRILLDOWN_SQL,
    "bronze_customer_drilldown": BRONZE_CUSTOMER_DRILLDOWN_SQL,
    "bronze_audit_suite": BRONZE_AUDIT_SUITE_SQL,
    "silver_quality_suite": SILVER_QUALITY_SUITE_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "ingest_sales_extracts": INGEST_SALES_EXTRACTS_SQL,
    "sales_extract_rejects": SALES_EXTRACT_REJECTS_SQL,
    "incremental_sales_merge": INCREMENTAL_SALES_MERGE_SQL,
    **BRONZE_CHECK_SQL,
    **{name: combine(SILVER, sql) for name, sql in SILVER_CHECK_SQL.items()},
}

# Queries whose output carries the load timestamp.
STAMPED = frozenset({
    "silver_customers", "silver_products", "silver_sales",
    "silver_demographics", "silver_locations", "silver_categories", "incremental_sales_merge",
})


def render(sql: str, as_of: dt.date | None = None, loaded_at: dt.datetime | None = None) -> str:
    """Fills the run parameters: literals when given, else the database's own clock
    for ``as_of`` (``current_date``) and ``now`` for ``loaded_at``."""
    a = f"DATE '{as_of.isoformat()}'" if as_of else "current_date"
    t = (
        f"TIMESTAMP '{loaded_at.isoformat(sep=' ')}'" if loaded_at
        else "CAST(localtimestamp AS TIMESTAMP)"
    )
    return sql.replace(":as_of", a).replace(":loaded_at", t)
