"""DuckDB statements of the sales of landed files and the event stream together."""

from tillflow.plans.batch_sql import BATCH_TYPED_CTE
from tillflow.plans.events_sql import EVENTS_CTE

BATCH_AND_STREAM_DAILY_SALES_SQL = "WITH " + BATCH_TYPED_CTE + "," + EVENTS_CTE + r"""
, sales AS (
  SELECT region_id, d AS sales_date, 1 AS b, 0 AS s, quantity_value AS quantity, amount_exact FROM batch_survivors
  UNION ALL
  SELECT region_id, CAST(event_time AS DATE), 0, 1, quantity, amount_exact FROM ev_outcome WHERE rejection_reason IS NULL)
SELECT region_id, sales_date, CAST(sum(b) AS BIGINT) AS batch_transactions, CAST(sum(s) AS BIGINT) AS stream_transactions,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(round(coalesce(sum(amount_exact) FILTER (WHERE b = 1), 0), 2) AS DOUBLE) AS batch_sales,
  CAST(round(coalesce(sum(amount_exact) FILTER (WHERE s = 1), 0), 2) AS DOUBLE) AS stream_sales,
  CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_sales
FROM sales GROUP BY region_id, sales_date
"""

CUSTOMER_VALUE_SCORES_SQL = "WITH " + BATCH_TYPED_CTE + "," + EVENTS_CTE + r"""
, sales AS (
  SELECT customer_id, d AS sales_date, amount_exact FROM batch_survivors
  UNION ALL
  SELECT customer_id, CAST(event_time AS DATE), amount_exact FROM ev_outcome WHERE rejection_reason IS NULL),
customers AS (
  SELECT customer_id, max(sales_date) AS last_purchase_date, count(*) AS purchases,
    CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_sales
  FROM sales WHERE regexp_matches(customer_id, '[^ ]') GROUP BY customer_id)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM customers
"""
