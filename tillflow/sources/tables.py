"""Parquet tables of the retail platform.

``root`` is a folder holding one ``<name>.parquet`` per table.  Only the
columns a job selects are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.partitioning import spread_over_cores

TRANSACTION_FIELDS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_amount",
    "region_id",
    "product_id",
    "quantity",
    "payment_method",
]

LINE_KEY = ["file_id", "line_number"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per data line of every landed CSV file, fields as text."""
    lines = read_table(spark, root, "pos_transactions").select(*LINE_KEY, *TRANSACTION_FIELDS)
    return spread_over_cores(lines, LINE_KEY)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per CSV landing: id, name, sending system, arrival, header."""
    return read_table(spark, root, "landed_files").select(
        "file_id", "file_name", "source_system", "landed_at", "header_line"
    )


def event_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per record read from the sale-event stream, in file order.

    Not repartitioned here: classification numbers records in scan order
    first, then spreads them."""
    return read_table(spark, root, "txn_events").select(
        "event_seq", "received_at", "payload"
    )
