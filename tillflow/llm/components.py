"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.batches import saved


def component_roots(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: (``node``, ``root``).

    ``edges`` has two long columns, ``a`` and ``b``; loops, repeated edges and
    either direction are fine, rows with a null are left out, and no edges give
    no rows.  A root itself is not listed.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller ones.  Each step keeps the
    components and needs only a minimum per node, so a node with very many
    edges is never gathered in one task.  Steps are checkpointed in the shared
    folder, and their number grows with the logarithm of the longest path.
    """
    a, b = F.col("a"), F.col("b")
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        pairs = saved(_hang(_hang(pairs, larger=True), larger=False))
        now = pairs.select(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node on its smallest one."""
    both = pairs.union(pairs.select("b", "a")) if larger else pairs
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a > b").distinct()
