"""Apply a function to a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillflow.session import work_root

SLICE_BYTES = 2 << 20
#: Rows that Spark hands to Python at once; its default suits short rows, not texts.
BATCH_ROWS = 1000


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def filled_bytes(column: pa.Array) -> pa.Array:
    """Text or binary values as large binary; null becomes empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def buffer_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large binary array, and where each value starts and ends."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes each, or one longer text."""
    _, offsets = buffer_and_offsets(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def append_columns(
    df: DataFrame,
    text: str,
    added: str,
    function: Callable[[pa.Array], Sequence],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``df`` (default: all) with columns made from a text.

    ``function`` gets the UTF-8 bytes of ``text`` as an Arrow array (null is
    empty) and returns one sequence per column of the schema ``added``.  An
    input column that has the name of an added one is replaced.
    """
    new = T.StructType.fromDDL(added)
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name not in new.names]
    hidden = "text_bytes"
    while hidden in df.columns:
        hidden += "_"
    schema = T.StructType([*kept, *new.fields])
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = filled_bytes(batch.column(batch.num_columns - 1))
            for row, end in slices(texts):
                made = function(texts.slice(row, end - row))
                others = batch.slice(row, end - row).columns[:-1]
                arrays = [pa.array(x, kind) for x, kind in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*others, *arrays], schema.names)
        # Spark keeps the process for later tasks, which should not inherit free memory.
        pa.default_memory_pool().release_unused()

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    source = df.select(*(quoted(f.name) for f in kept), quoted(text).cast("binary").alias(hidden))
    return source.mapInArrow(run, schema)


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    work_root(df.sparkSession)
    return df.checkpoint()
