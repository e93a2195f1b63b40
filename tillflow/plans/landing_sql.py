"""DuckDB statements of what the landing-file queries return."""

from tillflow.plans.batch_sql import BATCH_TYPED_CTE, HEADER_CHECK_CTE

CSV_HEADER_CHECK_SQL = "WITH " + HEADER_CHECK_CTE + r"""
SELECT file_id, header_ok,
  list_filter(['transaction_id', 'customer_id', 'transaction_date', 'transaction_amount',
    'region_id', 'product_id', 'quantity', 'payment_method'],
    lambda x: NOT list_contains(names, x)) AS missing_columns,
  list_filter(names, lambda x: NOT list_contains(['transaction_id', 'customer_id',
    'transaction_date', 'transaction_amount', 'region_id', 'product_id', 'quantity',
    'payment_method'], x)) AS extra_columns
FROM header_checked
"""

FILE_QUALITY_REPORT_SQL = "WITH " + HEADER_CHECK_CTE + "," + BATCH_TYPED_CTE + r"""
, per_file AS (
  SELECT file_id, count(*) AS line_count,
    count(*) FILTER (WHERE NOT (f_id OR f_customer OR f_date OR f_amount OR f_region
      OR f_product OR f_quantity OR f_payment)) AS valid_lines
  FROM batch_flagged GROUP BY file_id),
tuples AS (
  SELECT file_id, count(*) AS n FROM (
    SELECT DISTINCT file_id, transaction_id, customer_id, transaction_date, transaction_amount,
      region_id, product_id, quantity, payment_method FROM pos_transactions) GROUP BY file_id),
firsts AS (SELECT file_name, min(file_id) AS first_id FROM landed_files GROUP BY file_name)
SELECT h.file_id, h.file_name,
  CAST(coalesce(p.line_count, 0) AS BIGINT) AS line_count,
  CAST(coalesce(p.valid_lines, 0) AS BIGINT) AS valid_lines,
  CAST(coalesce(p.line_count - p.valid_lines, 0) AS BIGINT) AS rejected_lines,
  CAST(coalesce(p.line_count - t.n, 0) AS BIGINT) AS repeated_lines,
  h.header_ok,
  h.file_id > f.first_id AS redelivery
FROM header_checked h
LEFT JOIN per_file p ON p.file_id = h.file_id
LEFT JOIN tuples t ON t.file_id = h.file_id
JOIN firsts f ON f.file_name = h.file_name
"""

REDELIVERED_FILES_SQL = r"""
SELECT file_name, CAST(count(*) AS BIGINT) AS landings,
  arg_min(file_id, (landed_at, file_id)) AS first_file_id,
  timezone('UTC', min(landed_at)) AS first_landed_at,
  arg_max(file_id, (landed_at, file_id)) AS last_file_id,
  timezone('UTC', max(landed_at)) AS last_landed_at
FROM landed_files GROUP BY file_name HAVING count(*) > 1
"""

SOURCE_SYSTEM_REJECTIONS_SQL = "WITH " + BATCH_TYPED_CTE + r"""
, per_system AS (
  SELECT f.source_system,
    count(*) FILTER (WHERE b.f_id) AS missing_transaction_id,
    count(*) FILTER (WHERE b.f_customer) AS missing_customer_id,
    count(*) FILTER (WHERE b.f_date) AS invalid_date,
    count(*) FILTER (WHERE b.f_amount) AS invalid_amount,
    count(*) FILTER (WHERE b.f_region) AS missing_region_id,
    count(*) FILTER (WHERE b.f_product) AS missing_product_id,
    count(*) FILTER (WHERE b.f_quantity) AS invalid_quantity,
    count(*) FILTER (WHERE b.f_payment) AS invalid_payment_method
  FROM landed_files f LEFT JOIN batch_flagged b ON b.file_id = f.file_id
  GROUP BY f.source_system)
SELECT source_system, rule, CAST(failed_lines AS BIGINT) AS failed_lines
FROM per_system UNPIVOT (failed_lines FOR rule IN (
  missing_transaction_id, missing_customer_id, invalid_date, invalid_amount,
  missing_region_id, missing_product_id, invalid_quantity, invalid_payment_method))
"""
