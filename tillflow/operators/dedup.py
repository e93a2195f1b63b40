"""Keeping one row per key.

``first_per_key`` picks the row that sorts first on an explicit order.  It
is an aggregation of ``min(struct(order..., payload...))`` rather than a
``row_number`` window: the aggregate is computed partially before the
shuffle, so a key holding a large share of all rows collapses to one row
per map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """One row per ``keys``: the row smallest on ``order`` (ascending, binary
    text order), with ``carry`` columns taken from that same row.

    ``where`` restricts the candidates.  It is applied inside the aggregate
    rather than as a filter: a filter over computed columns is pushed below
    their projection and would compute every parsed value twice.

    Order columns must be non-null for a deterministic choice; ties on the
    whole order are broken by the carry columns.
    """
    row = F.struct(*[F.col(c) for c in [*order, *carry]])
    if where is not None:
        row = F.when(where, row)
    grouped = df.groupBy(*keys).agg(F.min(row).alias("_first"))
    if where is not None:
        grouped = grouped.filter(F.col("_first").isNotNull())
    return grouped.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *carry]])


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key, all columns from the same row."""
    return df.dropDuplicates(list(keys))
