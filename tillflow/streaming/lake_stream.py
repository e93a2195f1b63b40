"""Streaming transaction events into the lake zones.

Events carry the eight transaction fields as one JSON object per line.
Each micro-batch stores its lines under ``stream_lines/batch_id=<n>``,
sets its rejected lines aside in the quarantine zone, as received and with
the rules they fail, and then refreshes only the processed and curated days its lines can
change (``tillflow.plans.lake.refresh_curated``).  Every write replaces
what the same batch id wrote before, so a replayed micro-batch changes
nothing; the zones always equal a batch run over all lines delivered.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.batch_rules import batch_failed_rules, batch_valid, with_batch_types
from tillflow.functions.event_rules import is_blank
from tillflow.plans.lake import refresh_curated, zone_path
from tillflow.sources.tables import TRANSACTION_FIELDS

LINE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRANSACTION_FIELDS])


def lines_from_json(records: DataFrame, text_col: str = "value") -> DataFrame:
    """The eight text fields of each non-blank JSON line, and the line itself
    as ``record``; numbers become their text, absent fields and unreadable
    lines become nulls."""
    parsed = records.filter(~is_blank(F.col(text_col))).select(
        F.from_json(F.col(text_col), LINE_SCHEMA).alias("_line"), F.col(text_col).alias("record")
    )
    return parsed.select(*[F.col(f"_line.{c}").alias(c) for c in TRANSACTION_FIELDS], "record")


def process_lake_batch(batch: DataFrame, batch_id: int, zone_root: str) -> None:
    spark = batch.sparkSession
    lines = lines_from_json(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = zone_path(zone_root, "stream_lines")
        lines.drop("record").write.mode("overwrite").parquet(f"{stored}/batch_id={batch_id}")
        typed = with_batch_types(lines)
        typed.filter(~batch_valid()).select(
            *TRANSACTION_FIELDS, "record", batch_failed_rules().alias("failed_rules")
        ).write.mode("overwrite").parquet(
            zone_path(zone_root, "quarantine", "stream", f"batch_id={batch_id}")
        )
        all_lines = (
            spark.read.parquet(stored)
            .filter(F.col("batch_id") <= batch_id)
            .select(*TRANSACTION_FIELDS)
        )
        refresh_curated(all_lines, lines, zone_root, processed=True)
    finally:
        lines.unpersist()


def start_lake_stream(
    spark: SparkSession,
    source_dir: str,
    zone_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process every JSON-lines file available under ``source_dir`` into the
    zones, then stop; a restart resumes from ``checkpoint_location``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.load(source_dir)
    return (
        records.writeStream.foreachBatch(
            lambda df, batch_id: process_lake_batch(df, batch_id, zone_root)
        )
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
