"""DuckDB statements of what the batch queries return, used by the tests
as an independent check.  Each runs over views named like the tables."""

# Lines typed as the batch read types them, with the batch validity flag.
BATCH_TYPED_CTE = r"""
batch_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(transaction_amount, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
          AND isfinite(TRY_CAST(transaction_amount AS DOUBLE))
         THEN TRY_CAST(transaction_amount AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(transaction_amount, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
          AND isfinite(TRY_CAST(transaction_amount AS DOUBLE))
         THEN TRY_CAST(transaction_amount AS DECIMAL(38,10)) END AS amount_exact,
    CASE WHEN regexp_full_match(quantity, '-?[0-9]+')
         THEN TRY_CAST(quantity AS INTEGER) END AS quantity_value,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS d
  FROM pos_transactions
),
batch_flagged AS (
  SELECT *,
    transaction_id IS NULL AS f_id,
    customer_id IS NULL AS f_customer,
    d IS NULL AS f_date,
    NOT coalesce(amount > 0, false) AS f_amount,
    region_id IS NULL AS f_region,
    product_id IS NULL AS f_product,
    NOT coalesce(quantity_value > 0, false) AS f_quantity,
    NOT coalesce(payment_method IN ('Credit Card', 'Debit Card', 'UPI', 'Cash'), false) AS f_payment
  FROM batch_typed
),
batch_valid AS (
  SELECT * FROM batch_flagged
  WHERE NOT (f_id OR f_customer OR f_date OR f_amount OR f_region OR f_product OR f_quantity OR f_payment)
),
batch_survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY d, amount, customer_id, region_id, product_id, quantity_value, payment_method) AS rn
    FROM batch_valid) WHERE rn = 1
),
batch_summary AS (
  SELECT region_id, d AS transaction_date_normalized,
    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day,
    CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(sum(quantity_value) AS BIGINT) AS total_quantity,
    CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_sales
  FROM batch_survivors GROUP BY region_id, d
)
"""

REGION_DAILY_SALES_SQL = "WITH " + BATCH_TYPED_CTE + "SELECT * FROM batch_summary"

BATCH_DATE_NORMALIZE_SQL = (
    "WITH " + BATCH_TYPED_CTE
    + "SELECT file_id, line_number, d AS transaction_date_normalized FROM batch_typed"
)

BATCH_NULL_ROWS_SQL = "WITH " + BATCH_TYPED_CTE + r"""
, named AS (
  SELECT file_id, line_number, list_filter([
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
      CASE WHEN amount IS NULL THEN 'transaction_amount' END,
      CASE WHEN region_id IS NULL THEN 'region_id' END,
      CASE WHEN product_id IS NULL THEN 'product_id' END,
      CASE WHEN quantity_value IS NULL THEN 'quantity' END,
      CASE WHEN payment_method IS NULL THEN 'payment_method' END], lambda x: x IS NOT NULL) AS null_columns
  FROM batch_typed)
SELECT * FROM named WHERE len(null_columns) > 0
"""

BATCH_RUN_SUMMARY_SQL = "WITH " + BATCH_TYPED_CTE + r"""
, counts AS (
  SELECT CAST(count(*) AS BIGINT) AS input_rows,
    CAST(count(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL
      OR transaction_date IS NULL OR amount IS NULL OR region_id IS NULL
      OR product_id IS NULL OR quantity_value IS NULL OR payment_method IS NULL) AS BIGINT) AS null_rows,
    CAST(count(*) FILTER (WHERE f_id OR f_customer OR f_date OR f_amount OR f_region
      OR f_product OR f_quantity OR f_payment) AS BIGINT) AS rejected_rows
  FROM batch_flagged)
SELECT input_rows, null_rows, rejected_rows,
  input_rows - rejected_rows AS valid_rows,
  input_rows - rejected_rows - (SELECT count(*) FROM batch_survivors) AS duplicates_removed,
  (SELECT CAST(count(*) AS BIGINT) FROM batch_survivors) AS final_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM batch_summary) AS aggregated_rows
FROM counts
"""

DAILY_SUMMARY_PREVIEW_SQL = (
    "WITH " + BATCH_TYPED_CTE
    + "SELECT * FROM batch_summary ORDER BY transaction_date_normalized, region_id LIMIT 100"
)

REJECTION_RULE_COUNTS_SQL = "WITH " + BATCH_TYPED_CTE + r"""
SELECT rule, CAST(failed_lines AS BIGINT) AS failed_lines FROM (
  SELECT
    count(*) FILTER (WHERE f_id) AS missing_transaction_id,
    count(*) FILTER (WHERE f_customer) AS missing_customer_id,
    count(*) FILTER (WHERE f_date) AS invalid_date,
    count(*) FILTER (WHERE f_amount) AS invalid_amount,
    count(*) FILTER (WHERE f_region) AS missing_region_id,
    count(*) FILTER (WHERE f_product) AS missing_product_id,
    count(*) FILTER (WHERE f_quantity) AS invalid_quantity,
    count(*) FILTER (WHERE f_payment) AS invalid_payment_method
  FROM batch_flagged) UNPIVOT (failed_lines FOR rule IN (
    missing_transaction_id, missing_customer_id, invalid_date, invalid_amount,
    missing_region_id, missing_product_id, invalid_quantity, invalid_payment_method))
"""

DUPLICATE_ID_CONFLICTS_SQL = r"""
WITH versions AS (
  SELECT transaction_id, count(*) AS n
  FROM pos_transactions WHERE transaction_id IS NOT NULL
  GROUP BY transaction_id, customer_id, transaction_date, transaction_amount,
    region_id, product_id, quantity, payment_method)
SELECT transaction_id, CAST(sum(n) AS BIGINT) AS line_count, CAST(count(*) AS BIGINT) AS versions
FROM versions GROUP BY transaction_id HAVING count(*) >= 2
"""

QUARANTINE_REJECTED_ROWS_SQL = "WITH " + BATCH_TYPED_CTE + r"""
SELECT file_id, line_number, transaction_id, customer_id, transaction_date,
  transaction_amount, region_id, product_id, quantity, payment_method,
  list_filter([
    CASE WHEN f_id THEN 'missing_transaction_id' END,
    CASE WHEN f_customer THEN 'missing_customer_id' END,
    CASE WHEN f_date THEN 'invalid_date' END,
    CASE WHEN f_amount THEN 'invalid_amount' END,
    CASE WHEN f_region THEN 'missing_region_id' END,
    CASE WHEN f_product THEN 'missing_product_id' END,
    CASE WHEN f_quantity THEN 'invalid_quantity' END,
    CASE WHEN f_payment THEN 'invalid_payment_method' END], lambda x: x IS NOT NULL) AS failed_rules
FROM batch_flagged
WHERE f_id OR f_customer OR f_date OR f_amount OR f_region OR f_product OR f_quantity OR f_payment
"""

PROCESSED_ZONE_WRITE_SQL = "WITH " + BATCH_TYPED_CTE + r"""
SELECT transaction_id, customer_id, d AS transaction_date_normalized,
  amount AS transaction_amount, region_id, product_id, quantity_value AS quantity,
  payment_method, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day
FROM batch_survivors
"""

CURATED_ZONE_SCAN_SQL = (
    "WITH " + BATCH_TYPED_CTE
    + "SELECT * FROM batch_summary WHERE transaction_date_normalized "
    + "BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'"
)

# The refresh ends with the same content as a full build over all lines.
CURATED_PARTITION_REFRESH_SQL = REGION_DAILY_SALES_SQL

# Header check of each landing, reused by the whole batch job.
HEADER_CHECK_CTE = r"""
header_names AS (
  SELECT file_id, file_name, landed_at,
    string_split(CASE WHEN starts_with(header_line, chr(65279))
                      THEN substr(header_line, 2) ELSE header_line END, ',') AS names
  FROM landed_files
),
header_checked AS (
  SELECT *, coalesce(names = ['transaction_id', 'customer_id', 'transaction_date',
    'transaction_amount', 'region_id', 'product_id', 'quantity', 'payment_method'], false) AS header_ok
  FROM header_names
)
"""

BATCH_SALES_ETL_SQL = "WITH " + HEADER_CHECK_CTE + "," + BATCH_TYPED_CTE.replace(
    "FROM pos_transactions",
    "FROM pos_transactions WHERE file_id IN (SELECT file_id FROM header_checked WHERE header_ok)",
) + "SELECT * FROM batch_summary"

APPROX_DAILY_DISTINCT_CUSTOMERS_EXACT_SQL = "WITH " + BATCH_TYPED_CTE + r"""
SELECT region_id, d AS transaction_date_normalized,
  CAST(count(DISTINCT customer_id) AS DOUBLE) AS customers_estimate
FROM batch_survivors GROUP BY region_id, d
"""
