"""DuckDB statements of what the reports return (cutoff 2025-12-31)."""

from tillflow.plans.batch_sql import BATCH_TYPED_CTE
from tillflow.plans.warehouse_sql import WAREHOUSE_CTE

# Growth to cents, rounded half away from zero with integer arithmetic so
# the statement is exact: sign * floor((|diff| * 20000 + |prev|) / (2 |prev|)).
_GROWTH = r"""
CASE WHEN previous_month_sales IS NULL OR previous_month_sales = 0 THEN NULL ELSE
  CAST(sign(total_sales - previous_month_sales) * sign(previous_month_sales)
    * ((abs(CAST((total_sales - previous_month_sales) * 100 AS HUGEINT)) * 20000
        + abs(CAST(previous_month_sales * 100 AS HUGEINT)))
       // (2 * abs(CAST(previous_month_sales * 100 AS HUGEINT)))) AS DECIMAL(38,0)) * 0.01
END
"""

TOP_CUSTOMERS_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT customer_id, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales GROUP BY customer_id ORDER BY total_sales DESC, customer_id LIMIT 10
"""

REGION_SALES_LAST_30_DAYS_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT region_id, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales WHERE full_date >= DATE '2025-12-01'
GROUP BY region_id ORDER BY total_sales DESC, region_id
"""

MONTHLY_SALES_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales GROUP BY ALL
"""

MOM_SALES_GROWTH_SQL = "WITH " + WAREHOUSE_CTE + r"""
, monthly AS (
  SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
    CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
  FROM wh_sales GROUP BY ALL),
lagged AS (
  SELECT *, lag(total_sales) OVER (ORDER BY year, month) AS previous_month_sales FROM monthly)
SELECT year, month, total_sales, previous_month_sales,
  CAST(""" + _GROWTH + r""" AS DECIMAL(38,2)) AS mom_growth_percentage
FROM lagged ORDER BY year, month
"""

REGION_MONTHLY_SALES_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT region_id, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales GROUP BY ALL
"""

REGION_MOM_GROWTH_SQL = "WITH " + WAREHOUSE_CTE + r"""
, monthly AS (
  SELECT region_id, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
    CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
  FROM wh_sales GROUP BY ALL),
lagged AS (
  SELECT *, lag(total_sales) OVER (PARTITION BY region_id ORDER BY year, month) AS previous_month_sales
  FROM monthly)
SELECT region_id, year, month, total_sales, previous_month_sales,
  CAST(""" + _GROWTH + r""" AS DECIMAL(38,2)) AS mom_growth_percentage
FROM lagged
"""

DUPLICATE_TRANSACTIONS_SQL = r"""
SELECT transaction_id, CAST(count(*) AS BIGINT) AS occurrence_count
FROM pos_transactions GROUP BY transaction_id HAVING count(*) > 1
ORDER BY occurrence_count DESC, transaction_id
"""

PERIOD_SALES_TOTAL_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT CAST(round(sum(transaction_amount), 2) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales WHERE year(full_date) = 2025 AND month(full_date) = 6
"""

INACTIVE_CUSTOMERS_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT customer_id FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM wh_sales s
                  WHERE s.customer_id = c.customer_id AND s.full_date >= DATE '2025-10-02')
ORDER BY customer_id
"""

TOP_CUSTOMERS_LAST_DAYS_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT customer_id, CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales WHERE full_date >= DATE '2025-10-02'
GROUP BY customer_id ORDER BY total_sales DESC, customer_id LIMIT 10
"""

PAYMENT_METHOD_SALES_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT payment_method, CAST(year(full_date) AS INTEGER) AS year,
  CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales GROUP BY ALL
"""

PRODUCT_MONTHLY_SALES_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT product_id, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS transaction_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales GROUP BY ALL
"""

CUSTOMER_LAST_PURCHASE_SQL = "WITH " + WAREHOUSE_CTE + r"""
, per_customer AS (
  SELECT customer_id, max(full_date) AS last_purchase_date,
    CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS lifetime_sales
  FROM wh_sales GROUP BY customer_id)
SELECT c.customer_id, p.last_purchase_date,
  CAST(DATE '2025-12-31' - p.last_purchase_date AS INTEGER) AS days_since, p.lifetime_sales
FROM dim_customer c LEFT JOIN per_customer p USING (customer_id)
"""

BATCH_WAREHOUSE_RECONCILIATION_SQL = "WITH " + BATCH_TYPED_CTE + "," + WAREHOUSE_CTE + r"""
, b AS (
  SELECT region_id, d AS sales_date, CAST(count(*) AS BIGINT) AS batch_count,
    CAST(round(sum(amount_exact), 2) AS DECIMAL(28,2)) AS batch_sales
  FROM batch_survivors GROUP BY region_id, d),
w AS (
  SELECT region_id, full_date AS sales_date, CAST(count(*) AS BIGINT) AS warehouse_count,
    CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS warehouse_sales
  FROM wh_sales GROUP BY region_id, full_date)
SELECT coalesce(b.region_id, w.region_id) AS region_id,
  coalesce(b.sales_date, w.sales_date) AS sales_date,
  b.batch_count, b.batch_sales, w.warehouse_count, w.warehouse_sales,
  coalesce(b.batch_count = w.warehouse_count AND b.batch_sales = w.warehouse_sales, false) AS matches
FROM b FULL OUTER JOIN w ON b.region_id = w.region_id AND b.sales_date = w.sales_date
"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH " + WAREHOUSE_CTE + r"""
, firsts AS (SELECT customer_id, date_trunc('month', min(full_date)) AS cohort FROM wh_sales GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort_month,
  CAST(date_diff('month', cohort, date_trunc('month', full_date)) AS INTEGER) AS months_since,
  any_value(n) AS cohort_customers, count(DISTINCT customer_id) AS active_customers,
  CAST(round(count(DISTINCT customer_id) * 100.0 / any_value(n), 2) AS DECIMAL(5,2)) AS retention_percentage,
  CAST(sum(transaction_amount) AS DECIMAL(28,2)) AS total_sales
FROM wh_sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, date_trunc('month', full_date), months_since
"""

PUBLISHED_WAREHOUSE_REPORTS_SQL = f"""
SELECT 'top_customers' AS report, customer_id AS subject, total_sales,
  CAST(NULL AS DECIMAL(28,2)) AS previous_month_sales, CAST(NULL AS DECIMAL(38,2)) AS mom_growth_percentage
FROM ({TOP_CUSTOMERS_SQL})
UNION ALL SELECT 'region_sales_last_30_days', region_id, total_sales, NULL, NULL
FROM ({REGION_SALES_LAST_30_DAYS_SQL})
UNION ALL SELECT 'mom_sales_growth', printf('%04d-%02d', year, month), total_sales,
  previous_month_sales, mom_growth_percentage
FROM ({MOM_SALES_GROWTH_SQL})
UNION ALL SELECT 'inactive_customers', customer_id, NULL, NULL, NULL
FROM ({INACTIVE_CUSTOMERS_SQL})
"""

_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

DIMENSION_ID_VARIANTS_SQL = f"""WITH {WAREHOUSE_CTE}
, ids AS (
  SELECT 'customer' AS dimension, customer_id AS source_id FROM dim_customer
  UNION ALL SELECT 'product', product_id FROM dim_product
  UNION ALL SELECT 'region', region_id FROM dim_region),
sold AS (
  SELECT 'customer' AS dimension, customer_id AS source_id, transaction_amount FROM wh_sales
  UNION ALL SELECT 'product', product_id, transaction_amount FROM wh_sales
  UNION ALL SELECT 'region', region_id, transaction_amount FROM wh_sales),
formed AS (
  SELECT *, translate(regexp_replace(source_id, '^{_SPACE}|{_SPACE}$', '', 'g'),
    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS common_id
  FROM ids)
SELECT dimension, source_id, common_id, count(transaction_amount) AS transaction_count,
  CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28,2)) AS total_sales
FROM (SELECT * FROM formed QUALIFY count(*) OVER (PARTITION BY dimension, common_id) > 1)
LEFT JOIN sold USING (dimension, source_id)
GROUP BY ALL
"""

# One deduplication per month, over the lines that had landed at its close.
MONTH_CLOSE_RESTATEMENTS_SQL = "WITH " + WAREHOUSE_CTE + r"""
, landed AS (SELECT v.*, date_trunc('month', full_date) AS m, landed_at FROM wh_valid v JOIN landed_files USING (file_id)),
months AS (SELECT DISTINCT m, timezone('UTC', m + INTERVAL 1 MONTH + INTERVAL 5 DAY) AS closed_at FROM landed),
ranked AS (
  SELECT months.m AS closing, l.m, amount_value, row_number() OVER (PARTITION BY months.m, transaction_id
    ORDER BY full_date, amount_value, customer_id, region_id, product_id, quantity_value, payment_method) AS rn
  FROM months JOIN landed l ON l.landed_at < closed_at),
at_close AS (SELECT m, count(*) AS n, sum(amount_value) AS s FROM ranked WHERE rn = 1 AND m = closing GROUP BY m),
today AS (SELECT date_trunc('month', full_date) AS m, count(*) AS n, sum(transaction_amount) AS s FROM wh_sales GROUP BY 1)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
  coalesce(c.n, 0) AS transactions_at_close, coalesce(c.s, 0) AS sales_at_close,
  coalesce(t.n, 0) AS transactions_now, coalesce(t.s, 0) AS sales_now, coalesce(t.s, 0) - coalesce(c.s, 0) AS restatement
FROM at_close c FULL JOIN today t USING (m)
"""
