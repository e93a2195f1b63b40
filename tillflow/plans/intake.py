"""Jobs that start from the CSV files which tills land.

Each landing is a folder ``file_id=<id>`` that holds one CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.lake import read_curated, run_batch_job
from tillflow.session import prepare_session
from tillflow.sources.files import read_csv_headers, read_csv_lines
from tillflow.sources.tables import LINE_KEY, TRANSACTION_FIELDS


def _file_id() -> F.Column:
    return F.regexp_extract("file_path", "/file_id=([0-9]+)/", 1).cast("bigint").alias("file_id")


def stage_csv_files(spark: SparkSession, landings: str, staging: str) -> DataFrame:
    """Read all landings into the staging table at ``staging``, replacing what
    it held; returns the table.

    Bad and repeated lines are kept.  Rows have the landing's ``file_id``, the
    ``line_number`` in it and the eight fields as text.
    """
    prepare_session(spark)
    lines = read_csv_lines(spark, landings).select(_file_id(), "line_number", *TRANSACTION_FIELDS)
    lines.write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging).select(*LINE_KEY, *TRANSACTION_FIELDS)


def batch_job_from_csv(spark: SparkSession, landings: str, zone_root: str) -> DataFrame:
    """The nightly batch job from CSV files: stage them, refuse those with a
    wrong header, and write the zones; returns the curated summary."""
    staged = stage_csv_files(spark, landings, f"{zone_root.rstrip('/')}/staging/transactions")
    files = read_csv_headers(spark, landings).select(_file_id(), "header_line")
    run_batch_job(staged, files, zone_root)
    return read_curated(spark, zone_root)
