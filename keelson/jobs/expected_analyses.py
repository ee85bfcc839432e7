"""Expected SQL (DuckDB dialect) stating what the analysis jobs return, used to test them."""

from __future__ import annotations

from keelson.jobs.expected_sql import INCREMENTAL_SALES_MERGE_SQL, SILVER, SILVER_SALES, STAR, combine

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
counts AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together
  FROM items a JOIN items b ON a.o = b.o AND a.p < b.p GROUP BY a.p, b.p)
SELECT product_a, product_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT o) FROM items) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.p = product_a JOIN counts cb ON cb.p = product_b
WHERE orders_together >= 2 AND lift > 1"""

# One character added, missing or replaced is an edit distance of 1; two swapped neighbours are
# told by a distance of 1 that counts them as one error, but of 2 without.
PROBABLE_CUSTOMER_MATCHES_SQL = """
WITH crm AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM crm_cust_info WHERE cst_key IS NOT NULL),
erp AS (
  SELECT DISTINCT 'demographics' AS source,
    upper(rtrim(CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END, ' ')) AS k
  FROM erp_cust_az12 WHERE cid IS NOT NULL
  UNION SELECT DISTINCT 'locations', upper(rtrim(replace(cid, '-', ''), ' ')) FROM erp_loc_a101 WHERE cid IS NOT NULL),
typed AS MATERIALIZED (SELECT * FROM erp WHERE k NOT IN (SELECT k FROM crm)),
meant AS MATERIALIZED (
  SELECT s.source, c.k FROM crm c CROSS JOIN (VALUES ('demographics'), ('locations')) s(source)
  WHERE NOT EXISTS (SELECT 1 FROM erp x WHERE x.source = s.source AND x.k = c.k)),
pairs AS (
  SELECT e.source, e.k AS erp_number, c.k AS crm_number,
    CASE WHEN length(e.k) > length(c.k) THEN 'added' WHEN length(e.k) < length(c.k) THEN 'missing'
      WHEN levenshtein(e.k, c.k) = 1 THEN 'replaced' ELSE 'swapped' END AS error
  FROM typed e JOIN meant c ON e.source = c.source AND damerau_levenshtein(e.k, c.k) = 1)
SELECT *, count(*) OVER (PARTITION BY source, erp_number) AS candidates FROM pairs"""

PRICE_BEFORE_ORDER_SQL = f"""
WITH merged AS ({INCREMENTAL_SALES_MERGE_SQL}),
days AS (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS k, sls_order_dt AS d, max(sls_price) AS p FROM merged
  WHERE sls_price IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT m.sls_ord_num AS order_number, m.sls_prd_key AS product_number, m.sls_cust_id AS customer_id,
  m.sls_order_dt AS order_date, m.sls_price AS price, e.d AS previous_date, e.p AS previous_price,
  CAST(m.sls_price AS BIGINT) - e.p AS price_change
FROM merged m ASOF LEFT JOIN days e ON upper(rtrim(m.sls_prd_key, ' ')) = e.k AND m.sls_order_dt > e.d"""

_CHANGED = (
    "sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price"
)
TABLE_CHANGES_SQL = f"""
WITH before AS ({combine([SILVER_SALES], "SELECT * FROM silver_sales")}),
after AS ({INCREMENTAL_SALES_MERGE_SQL}),
copies AS (
  SELECT {_CHANGED}, sum(b) AS copies_before, sum(a) AS copies_after
  FROM (SELECT {_CHANGED}, 1 AS b, 0 AS a FROM before UNION ALL SELECT {_CHANGED}, 0, 1 FROM after)
  GROUP BY {_CHANGED} HAVING sum(b) <> sum(a))
SELECT c.* REPLACE (CAST(copies_before AS BIGINT) AS copies_before, CAST(copies_after AS BIGINT) AS copies_after),
  CASE WHEN NOT EXISTS (SELECT 1 FROM before x WHERE x.sls_ord_num IS NOT DISTINCT FROM c.sls_ord_num
                          AND x.sls_prd_key IS NOT DISTINCT FROM c.sls_prd_key) THEN 'added'
       WHEN NOT EXISTS (SELECT 1 FROM after x WHERE x.sls_ord_num IS NOT DISTINCT FROM c.sls_ord_num
                          AND x.sls_prd_key IS NOT DISTINCT FROM c.sls_prd_key) THEN 'removed'
       ELSE 'changed' END AS change
FROM copies c"""

SALES_SUBTOTALS_SQL = combine(STAR, """
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(year) = 0 THEN 'year' END) AS grouped_by,
  country, category, year, CAST(sum(sales_amount) AS BIGINT) AS revenue,
  count(DISTINCT order_number) AS orders, count(DISTINCT customer_id) AS customers
FROM (
  SELECT c.country, p.category, CAST(year(f.order_date) AS INTEGER) AS year, f.sales_amount, f.order_number, c.customer_id
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)
GROUP BY CUBE (country, category, year)""")

CUSTOMER_ORDER_STREAKS_SQL = combine(SILVER, """
SELECT customer_id, CAST(sum(n) AS BIGINT) AS active_months, arg_max(n, (n, streak_end)) AS longest_streak,
  arg_max(streak_start, (n, streak_end)) AS streak_start, arg_max(streak_end, (n, streak_end)) AS streak_end
FROM (
  SELECT customer_id, count(*) AS n, min(m) AS streak_start, max(m) AS streak_end
  FROM (
    SELECT customer_id, m, datediff('month', DATE '1900-01-01', m) - row_number() OVER (PARTITION BY customer_id ORDER BY m) AS run
    FROM (SELECT DISTINCT sls_cust_id AS customer_id, CAST(date_trunc('month', sls_order_dt) AS DATE) AS m
          FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL))
  GROUP BY customer_id, run)
GROUP BY customer_id""")

UNUSUAL_SALES_DAYS_SQL = combine(SILVER, """
, days AS (
  SELECT CAST(d AS DATE) AS day, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, count(sls_order_dt) AS lines
  FROM (SELECT unnest(generate_series(min(sls_order_dt), max(sls_order_dt), INTERVAL 1 DAY)) AS d FROM silver_sales)
  LEFT JOIN silver_sales ON sls_order_dt = CAST(d AS DATE)
  GROUP BY d)
SELECT a.day, a.revenue, a.lines, median(b.revenue) AS expected
FROM days a JOIN days b ON b.day <> a.day AND b.day BETWEEN a.day - 14 AND a.day + 14
GROUP BY a.day, a.revenue, a.lines
HAVING abs(a.revenue - median(b.revenue)) > 0.5 * abs(median(b.revenue))""".replace("\n, days", ", days", 1))

CUSTOMER_HISTORY_SQL = """
WITH cleaned AS (
  SELECT cst_id AS customer_id, cst_key AS customer_number, trim(cst_firstname, ' ') AS first_name,
    trim(cst_lastname, ' ') AS last_name,
    CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS marital_status,
    CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender,
    cst_create_date AS valid_from
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
daily AS (
  SELECT * FROM cleaned QUALIFY row_number() OVER (
    PARTITION BY customer_id, valid_from
    ORDER BY customer_number DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      marital_status DESC, gender DESC) = 1),
changes AS (
  SELECT * FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR row(customer_number, first_name, last_name, marital_status, gender) IS DISTINCT FROM
    lag(row(customer_number, first_name, last_name, marital_status, gender)) OVER w)
SELECT CAST(customer_id AS BIGINT) AS customer_id, customer_number, first_name, last_name, marital_status, gender, valid_from,
  CAST(lead(valid_from) OVER w - 1 AS DATE) AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY customer_id) AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""

PRODUCT_MARGINS_SQL = combine(SILVER, """
SELECT CAST(p.prd_id AS BIGINT) AS product_id, p.cat_id AS category_id, p.prd_nm AS product_name, p.prd_start_dt AS version_start,
  count(*) AS lines, CAST(sum(s.sls_quantity) AS BIGINT) AS quantity, CAST(sum(s.sls_sales) AS BIGINT) AS revenue,
  CAST(sum(CAST(s.sls_quantity AS BIGINT) * p.prd_cost) AS BIGINT) AS total_cost,
  CAST(sum(s.sls_sales) - sum(CAST(s.sls_quantity AS BIGINT) * p.prd_cost) AS BIGINT) AS margin
FROM silver_sales s LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
  AND s.sls_order_dt BETWEEN p.prd_start_dt AND coalesce(p.prd_end_dt, DATE '9999-12-31')
WHERE s.sls_sales IS NOT NULL AND s.sls_quantity IS NOT NULL
GROUP BY p.prd_id, p.cat_id, p.prd_nm, p.prd_start_dt""")

EXPECTED_ANALYSES: dict[str, str] = {
}
