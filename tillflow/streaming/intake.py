"""JSON-lines event files taken into the raw zone as a stream.

The stream remembers which files it has read, so a file is stored once, in
whichever run it turns up and however old it is.  Each micro-batch writes its
own folder and writes it anew when it is repeated after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.event_rules import is_blank
from tillflow.session import is_folder, path_exists, prepare_session
from tillflow.streaming.classify import stamp_ingestion

#: A file older than the newest by more than this would be passed over.
_ANY_AGE = "36500d"

_BLOCK = ["file_path", "block_start"]


def _zone(zone_root: str) -> str:
    return f"{zone_root.rstrip('/')}/raw/event_files"


def take_in_event_files(
    spark: SparkSession, source: str, zone_root: str, max_files_per_trigger: int | None = None
) -> None:
    """Store every line of the files in ``source`` that were not read before.

    Lines are kept as they are, blank and broken ones too, with the UTC time
    when they were taken in.  A missing folder is an error.
    """
    prepare_session(spark)
    if not path_exists(spark, source) or not is_folder(spark, source):
        raise FileNotFoundError(source)
    reader = spark.readStream.option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(source).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("payload"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        placed = stamp_ingestion(batch.withColumn("position", F.monotonically_increasing_id()))
        placed.write.mode("overwrite").parquet(f"{_zone(zone_root)}/batch_id={batch_id}")

    query = (
        lines.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{zone_root.rstrip('/')}/state/event_files")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_event_files(spark: SparkSession, zone_root: str) -> DataFrame:
    """Stored lines that are not blank: ``file_name``, ``line_number`` (from 1,
    blank lines counted), ``payload`` and ``ingested_at``.

    A large file is read in blocks by several tasks.  Lines are numbered within
    their block when stored, and the blocks before it are added here.
    """
    if not path_exists(spark, _zone(zone_root)):
        return spark.createDataFrame([], "file_name string, line_number long, payload string, ingested_at timestamp")
    stored = spark.read.parquet(_zone(zone_root))
    blocks = stored.groupBy(*_BLOCK).agg(F.min("position").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*_BLOCK, "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (
        stored.filter(~is_blank(F.col("payload")))
        .join(offsets, _BLOCK)
        .select(
            "file_name",
            (F.col("_before") + F.col("position") - F.col("_first") + 1).alias("line_number"),
            "payload",
            "ingested_at",
        )
    )
