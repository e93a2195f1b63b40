"""Exact top-k search by inner product, one group of dimensions at a time.

Vectors lie in blocks, dimension by dimension.  A query adds up its products
over a few dimensions for a whole block, and then drops every vector that could
not reach the k-th best score even if all that is left of it pointed the way of
the query.  The survivors are compacted and go on to the next dimensions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import quoted

NEIGHBOURS, SCALE, QUERY_STEP = 5, 256, 50
DIMENSIONS = 8
QUERY_BLOCK, VECTOR_BLOCK = 2048, 16384

_FOUND = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors in columns, filled up with zeros."""
    ids = table.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    vectors = table.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(ids), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return ids[order], np.ascontiguousarray(out[order].T)


def best_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of a block for each query, ties to the smaller id."""
    query_ids, points = _matrix(queries)
    ids, block = _matrix(vectors)
    size = max(len(points), len(block))
    points = np.pad(points, ((0, size - len(points)), (0, 0)))
    block = np.pad(block, ((0, size - len(block)), (0, 0)))
    # Whole numbers add up exactly as doubles below 2**53 and as 64-bit integers below
    # 2**63.  Beside a larger score, extended doubles keep those that fit in 64 bits exact.
    bound = size * np.abs(points).max(initial=0) * np.abs(block).max(initial=0)
    exact = np.float64 if bound < 2**52 else np.int64 if bound < 2**63 else np.longdouble
    points, block = points.astype(exact), block.astype(exact)
    cuts = range(0, size, DIMENSIONS)
    rest_of = lambda m: np.sqrt(np.cumsum(np.square(m.astype(np.float64))[::-1], 0)[::-1])
    rest, query_rest = rest_of(block), rest_of(points)
    out = []
    for q, query_id in enumerate(query_ids):
        point = points[:, q]
        # Scores of the vectors longest along the query's first dimensions give a first bar.
        first = point[:DIMENSIONS] @ block[:DIMENSIONS]
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            likely = others[np.argpartition(first[others], -4 * k)[-4 * k :]] if len(others) > 4 * k else others
            bar = np.sort(point @ block[:, likely])[-k]
        else:
            bar = None
        alive, score = others, first[others]
        for cut in cuts[1:]:
            if bar is not None:
                reach = score + query_rest[cut, q] * rest[cut, alive] * (1 + 1e-9) + 1e-3
                inside = reach >= bar
                alive, score = alive[inside], score[inside]
            score = score + point[cut : cut + DIMENSIONS] @ block[cut : cut + DIMENSIONS, alive]
        order = np.lexsort((ids[alive], -score))[:k]
        if exact is np.longdouble and (np.abs(score[order]) >= 2**63).any():
            raise OverflowError(f"a score of query {query_id} does not fit in 64 bits")
        out.append((np.full(len(order), query_id), ids[alive[order]], score[order].astype(np.int64)))
    columns = [np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*out, strict=True)] if out else [[]] * 3
    return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])


def top_matches(
    vectors: DataFrame, is_query: Column, *, vec_id: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, scale: float = SCALE
) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, the row itself excepted.

    Components are scaled and rounded down to whole numbers, so scores are
    exact.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties
    go to the smaller id, and a query with fewer others gets them all.  Rows
    with a null id, a null vector, or a null or non-finite component take no
    part.  A shorter vector counts as zero in the components it lacks.  Repeated
    rows each take part.  A score among the best that does not fit in 64 bits is
    an error.

    Queries and vectors meet in blocks of bounded size, each pair of blocks once.
    """
    finite = F.forall(quoted(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(quoted(vector), lambda x: F.floor(x.cast("double") * float(scale)).cast("double"))
    rows = vectors.where(quoted(vec_id).isNotNull() & quoted(vector).isNotNull() & finite).select(
        quoted(vec_id).cast("long").alias("id"), whole.alias("vector"), is_query.alias("is_query")
    )
    queries = rows.where("is_query").select("id", "vector")
    n_queries, n_rows = rows.select(F.count_if("is_query"), F.count("*")).first()
    query_blocks, blocks = (max(1, math.ceil(n / size)) for n, size in ((n_queries, QUERY_BLOCK), (n_rows, VECTOR_BLOCK)))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(n_own)).alias(own)
        return df.select("id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    keys = ["query_block", "block"]
    left = dealt(queries, keys[0], query_blocks, keys[1], blocks)
    right = dealt(rows, keys[1], blocks, keys[0], query_blocks)
    left, right = (x.withColumns({c: F.col(c).cast("long") for c in keys}) for x in (left, right))
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(lambda a, b: best_matches(a, b, k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return top_matches(vectors, F.col("vec_id") % QUERY_STEP == 0)
