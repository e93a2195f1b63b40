"""Values that cut a table into equal shares, found without sorting it in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import work_root


def share_bounds(df: DataFrame, measures: Mapping[str, Column], shares: int) -> dict[str, list[float]]:
    """For each measure (a double), the last value of its first 1/n, 2/n, ... of rows.

    A row has at least k/n of all rows strictly below it exactly when its value
    is above the k-th bound.  Equal values are counted together first, so a value
    that most rows share is one row afterwards.  The distinct values are then
    split by range, and each range adds up its own after the total of those
    before it.  An empty table has no bounds.
    """
    work_root(df.sparkSession)
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in measures.items())))
    counted = df.select(each.alias("m")).groupBy("m.name", "m.value").agg(F.count(F.lit(1)).alias("n"))
    # Saved, because another run of a range split could place rows elsewhere.
    placed = counted.repartitionByRange("name", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = placed.groupBy("name", "range").agg(F.sum("n").alias("inside"))
    by_name = Window.partitionBy("name")
    until = by_name.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ranges.select(
        "name", "range", (F.sum("inside").over(until) - F.col("inside")).alias("before"), F.sum("inside").over(by_name).alias("all")
    )
    inside = Window.partitionBy("name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = placed.withColumn("until", F.sum("n").over(inside)).join(before, ["name", "range"])
    enough = lambda k: (F.col("before") + F.col("until")) * shares >= F.col("all") * k
    bounds = reached.groupBy("name").agg(F.array(*(F.min(F.when(enough(k), F.col("value"))) for k in range(1, shares))).alias("bounds"))
    return {row["name"]: row["bounds"] for row in bounds.collect()}
