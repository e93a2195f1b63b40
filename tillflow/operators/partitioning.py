"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_over_cores(
    df: DataFrame, keys: Sequence[str], min_partitions: int | None = None
) -> DataFrame:
    """Hash-partition a frame that arrives in fewer partitions than the
    cluster has cores, so CPU-heavy parsing is not left to one task.

    A single Parquet row group is read by one task however large it is; a
    big table of many files already has enough partitions and is returned
    unchanged, without a shuffle.  ``keys`` should be (nearly) unique per
    row: hashing them spreads rows evenly and deterministically, without the
    local sort a round-robin repartition performs.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except NotImplementedError:
        # Sessions without the RDD API (Spark Connect) keep the scan as is.
        return df
    if partitions < target:
        return df.repartition(target, *[F.col(k) for k in keys])
    return df
