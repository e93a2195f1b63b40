"""Readers for landed files: till CSV files and JSON-lines event files.

CSV lines are read as text (empty fields are null, a quoted empty field is
empty text), so the validation profiles type them exactly as they type the
lines table.  Spark binds CSV columns by position and would mix up a file whose
columns are swapped, so each file's own header says which column is which.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.headers import header_names, header_ok
from tillflow.sources.tables import TRANSACTION_FIELDS

# Spark reads both an empty field and a quoted empty field as its null
# marker; quoted empties are read as this marker instead and turned back
# into empty text.
_QUOTED_EMPTY = "\u0000quoted-empty"

# Columns that a file may have, known or not.
MOST_COLUMNS = 64

_LINE_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_number", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in TRANSACTION_FIELDS]
)


def _named_by_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pick the known columns of each file by the names in its first record."""
    path, places, lines = None, {}, 0
    for batch in batches:
        ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in zip([0, *ends], ends, strict=False):
            part = batch.slice(start, end - start)
            if part["file_path"][0].as_py() != path:
                path, lines = part["file_path"][0].as_py(), 0
                names = [part.column(k)[0].as_py() for k in range(MOST_COLUMNS + 1)]
                if names[-1] is not None:
                    raise ValueError(f"{path} has more than {MOST_COLUMNS} columns")
                names[0] = (names[0] or "").removeprefix("\ufeff")
                places = {name: names.index(name) for name in TRANSACTION_FIELDS if name in names}
                part = part.slice(1)
            n = part.num_rows
            numbers = pa.array(range(lines + 1, lines + n + 1), pa.int32())
            lines += n
            fields = [part.column(places[c]) if c in places else pa.nulls(n, pa.string()) for c in TRANSACTION_FIELDS]
            yield pa.RecordBatch.from_arrays([part["file_path"], numbers, *fields], names=_LINE_SCHEMA.names)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of every CSV file under ``path``: ``file_path``,
    ``line_number`` (records of the file from 1) and the eight fields as text.

    Each file's first line names its columns, so their order may differ and a
    column may be missing (null) or unknown (left out).  Fields may hold
    commas, doubled quotes and line breaks between quotes.  An empty field is
    null, a quoted empty one is empty text.  One task reads a file from start
    to end, since a line break may belong to a field.
    """
    columns = [f"_c{k}" for k in range(MOST_COLUMNS + 1)]
    # The last column is never selected: with a selection, the parser itself fills
    # the columns that a line lacks, while otherwise each costs an exception.
    declared = [*columns, "_unused"]
    raw = (
        spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in declared]))
        .option("columnPruning", True)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("emptyValue", _QUOTED_EMPTY)
        .csv(path)
        .select(*columns, F.col("_metadata.file_path").alias("file_path"))
    )
    text = lambda c: F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c)
    return raw.mapInArrow(_named_by_header, _LINE_SCHEMA).select(
        "file_path", "line_number", *[text(c) for c in TRANSACTION_FIELDS]
    )


def read_csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, header_line, header_ok) for every file under ``path``.

    The header is the first line of the block that starts at offset 0;
    within a read task lines keep file order, so it is the line with the
    smallest row position there.  No file is read whole into one row.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    first = (
        lines.filter(F.col("_start") == 0)
        .groupBy("file_path")
        .agg(F.min_by("value", "_pos").alias("header_line"))
    )
    return first.withColumn("header_ok", header_ok(header_names(F.col("header_line"))))


def read_checked_csv(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of the files whose header is exactly the expected one."""
    good = read_csv_headers(spark, path).filter("header_ok").select("file_path")
    return read_csv_lines(spark, path).join(good, "file_path", "left_semi")


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of JSON-lines event files: ``event_seq, received_at, payload``.

    ``event_seq`` numbers lines in read order (ascending within each file
    block); ``received_at`` is the file's modification time.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("event_seq"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
    )
