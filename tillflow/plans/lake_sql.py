"""DuckDB statements of what the lake-zone queries return."""

from tillflow.plans.batch_sql import (
    BATCH_SALES_ETL_SQL,
    CURATED_PARTITION_REFRESH_SQL,
    CURATED_ZONE_SCAN_SQL,
    PROCESSED_ZONE_WRITE_SQL,
    QUARANTINE_REJECTED_ROWS_SQL,
)

RAW_ZONE_INGEST_SQL = r"""
SELECT p.file_id, p.line_number, p.transaction_id, p.customer_id, p.transaction_date,
  p.transaction_amount, p.region_id, p.product_id, p.quantity, p.payment_method,
  CAST(timezone('UTC', f.landed_at) AS DATE) AS ingestion_date
FROM pos_transactions p JOIN landed_files f USING (file_id)
"""

INCREMENTAL_FILE_INGEST_SQL = r"""
SELECT p.file_id, p.line_number, p.transaction_id, p.customer_id, p.transaction_date,
  p.transaction_amount, p.region_id, p.product_id, p.quantity, p.payment_method
FROM pos_transactions p
WHERE p.file_id IN (SELECT file_id FROM landed_files
                    WHERE landed_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
"""

__all__ = [
    "BATCH_SALES_ETL_SQL",
    "CURATED_PARTITION_REFRESH_SQL",
    "CURATED_ZONE_SCAN_SQL",
    "INCREMENTAL_FILE_INGEST_SQL",
    "PROCESSED_ZONE_WRITE_SQL",
    "QUARANTINE_REJECTED_ROWS_SQL",
    "RAW_ZONE_INGEST_SQL",
]
