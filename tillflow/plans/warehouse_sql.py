"""DuckDB statements of what the warehouse queries return."""

# Staging typed by the warehouse text rules, and the fact rows they keep.
WAREHOUSE_CTE = r"""
wh_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_amount, '-?[0-9]+(\.[0-9]+)?')
          AND NOT (starts_with(transaction_amount, '-') AND regexp_matches(transaction_amount, '[1-9]'))
          AND abs(TRY_CAST(transaction_amount AS DECIMAL(38,2))) < 10000000000000000
         THEN CAST(TRY_CAST(transaction_amount AS DECIMAL(38,2)) AS DECIMAL(18,2)) END AS amount_value,
    CASE WHEN regexp_full_match(quantity, '[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity_value,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d') AS DATE) END AS full_date
  FROM pos_transactions
),
wh_valid AS (
  SELECT * FROM wh_typed
  WHERE regexp_matches(transaction_id, '[^ ]') AND regexp_matches(customer_id, '[^ ]')
    AND regexp_matches(region_id, '[^ ]') AND regexp_matches(product_id, '[^ ]')
    AND full_date IS NOT NULL AND amount_value IS NOT NULL AND quantity_value > 0
    AND payment_method IN ('Credit Card', 'Debit Card', 'UPI', 'Cash')
),
wh_sales AS (
  SELECT transaction_id, full_date, customer_id, product_id, region_id,
    amount_value AS transaction_amount, quantity_value AS quantity, payment_method
  FROM (SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY full_date, amount_value, customer_id, region_id, product_id, quantity_value, payment_method) AS rn
    FROM wh_valid) WHERE rn = 1
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id
  FROM (SELECT DISTINCT customer_id FROM pos_transactions WHERE regexp_matches(customer_id, '[^ ]'))
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id
  FROM (SELECT DISTINCT product_id FROM pos_transactions WHERE regexp_matches(product_id, '[^ ]'))
),
dim_region AS (
  SELECT CAST(row_number() OVER (ORDER BY region_id) AS BIGINT) AS region_key, region_id
  FROM (SELECT DISTINCT region_id FROM pos_transactions WHERE regexp_matches(region_id, '[^ ]'))
),
dim_date AS (
  SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
    full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
    CAST(day(full_date) AS INTEGER) AS day
  FROM (SELECT DISTINCT CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d') AS DATE) AS full_date
        FROM pos_transactions
        WHERE regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
  WHERE full_date IS NOT NULL
),
fact_transactions AS (
  SELECT CAST(row_number() OVER (ORDER BY s.transaction_id) AS BIGINT) AS transaction_key,
    s.transaction_id, d.date_key, c.customer_key, p.product_key, r.region_key,
    s.transaction_amount, s.quantity, s.payment_method, 1 AS transaction_count
  FROM wh_sales s
  JOIN dim_date d ON d.full_date = s.full_date
  JOIN dim_customer c ON c.customer_id = s.customer_id
  JOIN dim_product p ON p.product_id = s.product_id
  JOIN dim_region r ON r.region_id = s.region_id
),
fact_region_daily_sales AS (
  SELECT date_key, region_key, CAST(count(*) AS INTEGER) AS transaction_count,
    CAST(sum(quantity) AS INTEGER) AS total_quantity,
    CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS total_sales
  FROM fact_transactions GROUP BY date_key, region_key
)
"""

STAGING_TEXT_LOAD_SQL = r"""
SELECT file_id, line_number, transaction_id, customer_id, transaction_date,
  transaction_amount, region_id, product_id, quantity, payment_method
FROM pos_transactions
"""

WAREHOUSE_VALID_ROWS_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT file_id, line_number, transaction_id, customer_id, transaction_date,
  amount_value AS transaction_amount, region_id, product_id, quantity_value AS quantity,
  payment_method
FROM wh_valid
"""

DIM_CUSTOMER_SQL = "WITH " + WAREHOUSE_CTE + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = "WITH " + WAREHOUSE_CTE + "SELECT * FROM dim_product"
DIM_REGION_SQL = "WITH " + WAREHOUSE_CTE + "SELECT * FROM dim_region"
DIM_DATE_SQL = "WITH " + WAREHOUSE_CTE + "SELECT * FROM dim_date"
FACT_TRANSACTIONS_SQL = "WITH " + WAREHOUSE_CTE + "SELECT * FROM fact_transactions"
FACT_REGION_DAILY_SALES_SQL = "WITH " + WAREHOUSE_CTE + "SELECT * FROM fact_region_daily_sales"

FACT_WITH_DIMENSIONS_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT f.transaction_id, d.full_date, c.customer_id, p.product_id, r.region_id,
  f.transaction_amount, f.quantity, f.payment_method
FROM fact_transactions f
JOIN dim_date d USING (date_key)
JOIN dim_customer c USING (customer_key)
JOIN dim_product p USING (product_key)
JOIN dim_region r USING (region_key)
"""

WAREHOUSE_FULL_LOAD_SQL = "WITH " + WAREHOUSE_CTE + r"""
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'CUSTOMERS' AS metric, count(*) AS value FROM dim_customer
  UNION ALL SELECT 'DAILY_REGION_ROWS', count(*) FROM fact_region_daily_sales
  UNION ALL SELECT 'DATES', count(*) FROM dim_date
  UNION ALL SELECT 'FACT_ROWS', count(*) FROM fact_transactions
  UNION ALL SELECT 'PRODUCTS', count(*) FROM dim_product
  UNION ALL SELECT 'REGIONS', count(*) FROM dim_region
  UNION ALL SELECT 'STAGING_ROWS', count(*) FROM pos_transactions)
ORDER BY metric
"""

LOAD_EXPECTATION_CHECKS_SQL = "WITH " + WAREHOUSE_CTE + r"""
, checks AS (
  SELECT 'fact_duplicate_ids' AS check_name,
    CAST((SELECT count(*) FROM (SELECT transaction_id FROM fact_transactions
          GROUP BY transaction_id HAVING count(*) > 1)) AS DECIMAL(38,2)) AS actual,
    CAST(0 AS DECIMAL(38,2)) AS expected
  UNION ALL SELECT 'fact_rows_vs_summary_count',
    CAST((SELECT count(*) FROM fact_transactions) AS DECIMAL(38,2)),
    CAST((SELECT sum(transaction_count) FROM fact_region_daily_sales) AS DECIMAL(38,2))
  UNION ALL SELECT 'fact_sales_vs_summary_sales',
    CAST((SELECT sum(transaction_amount) FROM fact_transactions) AS DECIMAL(38,2)),
    CAST((SELECT sum(total_sales) FROM fact_region_daily_sales) AS DECIMAL(38,2))
  UNION ALL SELECT 'customer_keys_gapless',
    CAST((SELECT max(customer_key) FROM dim_customer) AS DECIMAL(38,2)),
    CAST((SELECT count(*) FROM dim_customer) AS DECIMAL(38,2))
  UNION ALL SELECT 'staging_rows',
    CAST((SELECT count(*) FROM pos_transactions) AS DECIMAL(38,2)),
    CAST((SELECT count(*) FROM pos_transactions) AS DECIMAL(38,2)))
SELECT check_name, actual, expected, actual IS NOT DISTINCT FROM expected AS passed FROM checks
"""

STAGING_VALUE_BOUNDS_AUDIT_SQL = r"""
WITH cells AS (
  SELECT file_id, line_number, unnest([
    {'c': 'transaction_id', 'v': transaction_id, 'lim': 50},
    {'c': 'customer_id', 'v': customer_id, 'lim': 50},
    {'c': 'transaction_date', 'v': transaction_date, 'lim': 50},
    {'c': 'transaction_amount', 'v': transaction_amount, 'lim': 50},
    {'c': 'region_id', 'v': region_id, 'lim': 50},
    {'c': 'product_id', 'v': product_id, 'lim': 50},
    {'c': 'quantity', 'v': quantity, 'lim': 50},
    {'c': 'payment_method', 'v': payment_method, 'lim': 30}]) AS cell
  FROM pos_transactions),
judged AS (
  SELECT file_id, line_number, cell.c AS column_name,
    CASE WHEN length(cell.v) > cell.lim THEN 'too_long'
         WHEN cell.c = 'transaction_amount' AND regexp_full_match(cell.v, '-?[0-9]+(\.[0-9]+)?')
              AND coalesce(abs(TRY_CAST(cell.v AS DECIMAL(38,2))) >= 10000000000000000, true)
         THEN 'overflow'
         WHEN cell.c = 'quantity' AND regexp_full_match(cell.v, '[0-9]+')
              AND TRY_CAST(cell.v AS INTEGER) IS NULL
         THEN 'overflow' END AS violation
  FROM cells)
SELECT * FROM judged WHERE violation IS NOT NULL
"""

# Ids of the first load are numbered before those that later landings bring.
WAREHOUSE_INCREMENTAL_LOAD_SQL = "WITH " + WAREHOUSE_CTE + r"""
, arrived AS (
  SELECT v.*, landed_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS later FROM pos_transactions v JOIN landed_files USING (file_id)),
customers AS (SELECT customer_id AS id, row_number() OVER (ORDER BY bool_and(later), customer_id) AS k
  FROM arrived WHERE regexp_matches(customer_id, '[^ ]') GROUP BY customer_id),
products AS (SELECT product_id AS id, row_number() OVER (ORDER BY bool_and(later), product_id) AS k
  FROM arrived WHERE regexp_matches(product_id, '[^ ]') GROUP BY product_id),
regions AS (SELECT region_id AS id, row_number() OVER (ORDER BY bool_and(later), region_id) AS k
  FROM arrived WHERE regexp_matches(region_id, '[^ ]') GROUP BY region_id),
transactions AS (SELECT transaction_id AS id,
    row_number() OVER (ORDER BY bool_and(landed_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'), transaction_id) AS k
  FROM wh_valid JOIN landed_files USING (file_id) GROUP BY transaction_id)
SELECT t.k AS transaction_key, transaction_id,
  CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
  c.k AS customer_key, p.k AS product_key, r.k AS region_key, transaction_amount, quantity, payment_method, 1 AS transaction_count
FROM wh_sales JOIN transactions t ON t.id = transaction_id JOIN customers c ON c.id = customer_id
  JOIN products p ON p.id = product_id JOIN regions r ON r.id = region_id
"""
