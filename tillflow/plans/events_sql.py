"""DuckDB statements of what the event-stream queries return."""

# Records decoded and validated; ``reason`` is the first failing rule
# before the duplicate check, ``outcome`` the final rejection reason.
EVENTS_CTE = r"""
ev AS (
  SELECT event_seq, received_at, payload,
    CASE WHEN regexp_matches(payload, '^\s*\{') AND json_valid(payload)
         THEN CAST(payload AS JSON) END AS j
  FROM txn_events
  WHERE payload IS NOT NULL AND regexp_matches(payload, '[^ ]')
),
ev_fields AS (
  SELECT *,
    json_type(j, '$.transaction_id') AS t_id, json_extract(j, '$.transaction_id')::VARCHAR AS j_id,
    json_extract_string(j, '$.transaction_id') AS s_id,
    json_type(j, '$.customer_id') AS t_cu, json_extract_string(j, '$.customer_id') AS s_cu,
    json_type(j, '$.region_id') AS t_re, json_extract_string(j, '$.region_id') AS s_re,
    json_type(j, '$.quantity') AS t_q, CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         AND regexp_extract(payload, '"quantity"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) <> ''
         THEN regexp_extract(payload, '"quantity"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
         WHEN json_type(j, '$.quantity') = 'VARCHAR'
         AND regexp_extract(payload, '"quantity"\s*:\s*("(?:[^"\\]|\\.)*")', 1) <> ''
         THEN regexp_extract(payload, '"quantity"\s*:\s*("(?:[^"\\]|\\.)*")', 1)
         ELSE json_extract(j, '$.quantity')::VARCHAR END AS j_q,
    json_extract_string(j, '$.quantity') AS s_q,
    json_type(j, '$.amount') AS t_a, CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         AND regexp_extract(payload, '"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) <> ''
         THEN regexp_extract(payload, '"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
         WHEN json_type(j, '$.amount') = 'VARCHAR'
         AND regexp_extract(payload, '"amount"\s*:\s*("(?:[^"\\]|\\.)*")', 1) <> ''
         THEN regexp_extract(payload, '"amount"\s*:\s*("(?:[^"\\]|\\.)*")', 1)
         ELSE json_extract(j, '$.amount')::VARCHAR END AS j_a,
    json_extract_string(j, '$.amount') AS s_a,
    json_type(j, '$.event_time') AS t_t, CASE WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         AND regexp_extract(payload, '"event_time"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) <> ''
         THEN regexp_extract(payload, '"event_time"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
         WHEN json_type(j, '$.event_time') = 'VARCHAR'
         AND regexp_extract(payload, '"event_time"\s*:\s*("(?:[^"\\]|\\.)*")', 1) <> ''
         THEN regexp_extract(payload, '"event_time"\s*:\s*("(?:[^"\\]|\\.)*")', 1)
         ELSE json_extract(j, '$.event_time')::VARCHAR END AS j_t,
    json_extract_string(j, '$.event_time') AS s_t
  FROM ev
),
ev_typed AS (
  SELECT *,
    CASE WHEN t_q IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
         THEN TRY_CAST(TRY_CAST(trunc(TRY_CAST(j_q AS DECIMAL(38,6))) AS BIGINT) AS INTEGER)
         WHEN t_q = 'VARCHAR' AND regexp_full_match(s_q, '[+-]?[0-9]+')
         THEN TRY_CAST(TRY_CAST(s_q AS BIGINT) AS INTEGER) END AS quantity,
    CASE WHEN t_a IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN j_a
         WHEN t_a = 'VARCHAR'
          AND regexp_full_match(s_a, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
         THEN trim(s_a) END AS amount_text,
    CASE WHEN t_t = 'VARCHAR' AND regexp_full_match(s_t,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(s_t, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                            THEN s_t ELSE s_t || '+00:00' END AS TIMESTAMPTZ)) END AS event_time,
    list_filter([
      CASE WHEN t_a IS NULL OR t_a = 'NULL' OR (t_a = 'VARCHAR' AND s_a = '') THEN 'amount' END,
      CASE WHEN t_cu IS NULL OR t_cu = 'NULL' OR (t_cu = 'VARCHAR' AND s_cu = '') THEN 'customer_id' END,
      CASE WHEN t_t IS NULL OR t_t = 'NULL' OR (t_t = 'VARCHAR' AND s_t = '') THEN 'event_time' END,
      CASE WHEN t_q IS NULL OR t_q = 'NULL' OR (t_q = 'VARCHAR' AND s_q = '') THEN 'quantity' END,
      CASE WHEN t_re IS NULL OR t_re = 'NULL' OR (t_re = 'VARCHAR' AND s_re = '') THEN 'region_id' END,
      CASE WHEN t_id IS NULL OR t_id = 'NULL' OR (t_id = 'VARCHAR' AND s_id = '') THEN 'transaction_id' END
    ], lambda x: x IS NOT NULL) AS missing
  FROM ev_fields
),
ev_checked AS (
  SELECT *,
    CASE WHEN t_id = 'VARCHAR' THEN s_id END AS transaction_id,
    CASE WHEN t_cu = 'VARCHAR' THEN s_cu END AS customer_id,
    CASE WHEN t_re = 'VARCHAR' THEN s_re END AS region_id,
    TRY_CAST(amount_text AS DECIMAL(38,10)) AS amount_exact,
    TRY_CAST(amount_text AS DOUBLE) AS amount,
    CASE WHEN j IS NULL THEN 'Malformed JSON'
         WHEN len(missing) > 0 THEN 'Missing required fields: ' || array_to_string(missing, ', ')
         WHEN quantity IS NULL THEN 'Invalid quantity, amount or event_time'
         WHEN quantity <= 0 THEN 'Quantity must be greater than zero'
         WHEN TRY_CAST(amount_text AS DECIMAL(38,10)) IS NULL THEN 'Invalid quantity, amount or event_time'
         WHEN TRY_CAST(amount_text AS DECIMAL(38,10)) < 0 THEN 'Amount cannot be negative'
         WHEN event_time IS NULL THEN 'Invalid quantity, amount or event_time' END AS reason
  FROM ev_typed
),
ev_outcome AS (
  SELECT *,
    CASE WHEN reason IS NOT NULL THEN reason
         WHEN row_number() OVER (PARTITION BY reason IS NULL, j_id ORDER BY event_seq) > 1
         THEN 'Duplicate transaction_id' END AS rejection_reason
  FROM ev_checked
)
"""

EVENT_REJECTION_REASONS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_seq, transaction_id, rejection_reason FROM ev_outcome ORDER BY event_seq
"""

EVENT_DEAD_LETTERS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_seq, payload, rejection_reason FROM ev_outcome WHERE rejection_reason IS NOT NULL
"""

EVENT_STREAM_PROCESSING_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_seq, transaction_id, customer_id, region_id, quantity, amount, event_time
FROM ev_outcome WHERE rejection_reason IS NULL
"""

STREAM_REGION_TOTALS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT region_id, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_sales
FROM ev_outcome WHERE rejection_reason IS NULL GROUP BY region_id
"""

STREAM_REGION_DAILY_SALES_SQL = "WITH " + EVENTS_CTE + r"""
SELECT region_id, CAST(event_time AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  CAST(round(sum(amount_exact), 2) AS DOUBLE) AS total_sales
FROM ev_outcome WHERE rejection_reason IS NULL GROUP BY ALL
"""

STREAM_CHECKPOINT_REPORT_SQL = "WITH " + EVENTS_CTE + r"""
SELECT arg_max(transaction_id, event_seq) FILTER (WHERE rejection_reason IS NULL) AS last_processed_transaction_id,
  CAST(count(*) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS processed_count
FROM ev_outcome
"""

STREAM_RUN_SUMMARY_SQL = "WITH " + EVENTS_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS input_count,
  CAST(count(*) FILTER (WHERE rejection_reason IS NULL) AS BIGINT) AS processed_count,
  CAST(count(*) FILTER (WHERE rejection_reason IS NOT NULL) AS BIGINT) AS dlq_count,
  CAST(count(*) FILTER (WHERE rejection_reason = 'Duplicate transaction_id') AS BIGINT) AS duplicate_count
FROM ev_outcome
"""

EVENT_COMPLETENESS_SQL = "WITH " + EVENTS_CTE + r"""
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE j IS NOT NULL AND len(missing) = 0) AS BIGINT) AS valid,
  CAST(count(*) FILTER (WHERE NOT (j IS NOT NULL AND len(missing) = 0)) AS BIGINT) AS invalid
FROM ev_typed
"""

EVENT_LINE_PARSE_SQL = "WITH " + EVENTS_CTE + r"""
SELECT event_seq, j IS NOT NULL AS parse_ok, transaction_id, customer_id, region_id,
  j_q AS quantity_json, j_a AS amount_json, j_t AS event_time_json
FROM ev_checked
"""

EVENT_ARRIVAL_LAG_SQL = "WITH " + EVENTS_CTE + r"""
, lagged AS (
  SELECT CAST(event_time AS DATE) AS event_date,
    CAST(floor((epoch_us(received_at) - epoch_us(timezone('UTC', event_time))) / 1000000) AS BIGINT) AS lag_s
  FROM ev_outcome WHERE rejection_reason IS NULL)
SELECT event_date, CAST(count(*) AS BIGINT) AS accepted_events,
  CAST(count(*) FILTER (WHERE lag_s > 3600) AS BIGINT) AS late_over_1h,
  CAST(count(*) FILTER (WHERE lag_s > 86400) AS BIGINT) AS late_over_1d,
  max(lag_s) AS max_lag_seconds
FROM lagged GROUP BY event_date
"""

# Dead letters once more, with numeric event times written as instants.
DEAD_LETTER_REPLAY_SQL = "WITH replayed AS (WITH " + EVENTS_CTE + r"""
  SELECT event_seq, received_at, CASE WHEN t_t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
      AND TRY_CAST(j_t AS DOUBLE) >= -62135596800 AND TRY_CAST(j_t AS DOUBLE) < 253402300800
    THEN CAST(json_merge_patch(j, json_object('event_time', strftime(
      make_timestamp(CAST(trunc(TRY_CAST(j_t AS DECIMAL(38,12)) * 1000000) AS BIGINT)), '%Y-%m-%dT%H:%M:%S.%fZ'))) AS VARCHAR)
    ELSE payload END AS payload
  FROM ev_outcome WHERE rejection_reason IS NOT NULL),
taken AS (WITH """ + EVENTS_CTE + "SELECT j_id AS id FROM ev_outcome WHERE rejection_reason IS NULL)," + EVENTS_CTE.replace(
    "FROM txn_events", "FROM replayed"
) + r"""
SELECT event_seq, transaction_id, customer_id, region_id, quantity, amount, event_time
FROM ev_outcome WHERE rejection_reason IS NULL AND j_id NOT IN (SELECT id FROM taken)
"""
