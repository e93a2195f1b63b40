"""Rank all documents for each of many queries, by trees over both.

Documents become sparse vectors of the queries' terms.  In every block of
documents and every group of queries, a tree holds for each node the largest
value of each term below it.  The product of two nodes bounds the score of all
their pairs; where it stays under the weakest k-th score of the node's queries,
the whole batch of pairs is left out.  What remains is scored exactly.

A first search over a few documents gives every query a k-th score to start
with, so that most blocks of the full search are left out early and return
nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import BATCH_ROWS, filled_bytes, quoted, saved, slices
from tillflow.llm.words import spelled, split_words

BEST = 10
#: Weight of a document's length in its score, in hundredths, and how soon a repeated term counts no more.
LENGTH_SHARE, SATURATION = 75, 8
#: Query text of one broadcast, queries of one tree, and documents of one tree.
BLOCK_BYTES, GROUP_QUERIES, BLOCK_DOCS = 4 << 20, 512, 8192
#: Queries and documents below the lowest nodes, and nodes below each other node.
LEAF_QUERIES, LEAF_DOCS, BRANCHES = 8, 64, 8
#: One document in so many is searched first.
FIRST_SHARE = 64

#: ASCII bytes that are neither digits nor letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_VECTOR = "id long, size long, terms binary, counts binary"
_FOUND = "query int, doc_id long, score long"


class Queries:
    """The terms of some queries, numbered, and how often each query has them."""

    def __init__(self, texts: list[bytes]):
        words = split_words(pa.array(texts, pa.large_binary()), SEPARATORS, lower=True)
        coded = spelled(words).dictionary_encode()
        self.terms = coded.dictionary
        pairs, self.repeats = np.unique(words.rows * len(self.terms) + coded.indices.to_numpy(), return_counts=True)
        self.query, self.term = np.divmod(pairs, max(1, len(self.terms)))
        self.n = len(texts)


def term_vectors(docs: DataFrame, queries: Queries, doc_id: str, text: str) -> DataFrame:
    """Of each document its number of terms, and which of the queries' terms it has how often."""
    known = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = known.value
        for batch in batches:
            texts = filled_bytes(batch.column(1))
            for row, end in slices(texts):
                words = split_words(texts.slice(row, end - row), SEPARATORS, lower=True)
                term = pc.index_in(spelled(words), terms).fill_null(-1).to_numpy()
                held = term >= 0
                pairs, counts = np.unique(words.rows[held] * max(1, len(terms)) + term[held], return_counts=True)
                rows, term = np.divmod(pairs, max(1, len(terms)))
                cuts = np.searchsorted(rows, np.arange(words.n_rows + 1))
                parts = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for x in (term.astype("<i4"), counts.astype("<i4"))]
                columns = [batch.column(0).slice(row, end - row), pa.array(words.counts(), pa.int64()), *(pa.array(x, pa.binary()) for x in parts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "terms", "counts"])

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    rows = docs.where(quoted(doc_id).isNotNull()).select(quoted(doc_id).cast("long"), quoted(text).cast("binary"))
    return rows.mapInArrow(run, _VECTOR)


def term_weights(vectors: DataFrame, n_terms: int, n_docs: int) -> np.ndarray:
    """Weight of each query term by how few documents have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(n_terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=n_terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.int64()), pa.array(held[term], pa.int64())], ["term", "n"])

    held = np.zeros(n_terms, np.int64)
    found = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n"))
    for term, n in found.collect():
        held[term] = n
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)


def _upwards(lowest: np.ndarray) -> list[np.ndarray]:
    """A tree's levels from the root down: each node has the maxima of its branches."""
    levels = [lowest]
    while len(levels[0]) > 1:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), BRANCHES)))
    return levels


class QueryTree:
    """A group of queries over the terms they have, similar ones side by side."""

    def __init__(self, queries: Queries, first: int, weights: np.ndarray):
        own = (queries.query >= first) & (queries.query < first + GROUP_QUERIES)
        query, term = queries.query[own] - first, queries.term[own]
        n = min(GROUP_QUERIES, queries.n - first)
        terms = np.unique(term)
        self.place = np.full(len(queries.terms), -1, np.int32)
        self.place[terms] = np.arange(len(terms))
        values = np.zeros((n, len(terms)), np.int64)
        values[query, self.place[term]] = (weights[term] * queries.repeats[own])
        # A term's share of a score is below 10**6; doubles add such products exactly up to 2**53.
        exact = np.float64 if int(values.sum(1).max(initial=0)) * 10**6 < 2**53 else np.int64
        order = np.argsort(_leading(*np.nonzero(values), values[np.nonzero(values)], n), kind="stable")
        self.names, self.values = order + first, values[order].astype(exact)
        self.levels = _upwards(np.maximum.reduceat(self.values, np.arange(0, n, LEAF_QUERIES))) if len(terms) else []


def _leading(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The term with the largest value in each row; rows in its order share terms."""
    out = np.full(n, -1, np.int64)
    order = np.argsort(values, kind="stable")
    out[rows[order]] = terms[order]
    return out


class _Best:
    """The best documents found so far for each query of a tree."""

    def __init__(self, tree: QueryTree, bars: np.ndarray, k: int):
        self.k, self.bars = k, bars[tree.names].copy()
        self.found: list[list[tuple[int, int]]] = [[] for _ in tree.names]

    def weakest(self) -> list[np.ndarray]:
        """Of each node of the tree the lowest score that still counts for one of its queries."""
        levels = [np.minimum.reduceat(self.bars, np.arange(0, len(self.bars), LEAF_QUERIES))]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum.reduceat(levels[0], np.arange(0, len(levels[0]), BRANCHES)))
        return levels

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some queries, from the ``first`` on, with some documents."""
        for q in np.flatnonzero((scores >= self.bars[first : first + len(scores), None]).any(1)).tolist():
            good = np.flatnonzero(scores[q] >= self.bars[first + q])
            both = self.found[first + q] + list(zip((-scores[q, good]).astype(np.int64).tolist(), ids[good].tolist(), strict=True))
            both.sort()
            self.found[first + q] = both[: self.k]
            if len(both) >= self.k:
                self.bars[first + q] = -both[self.k - 1][0]


def search_block(tree: QueryTree, best: _Best, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
    """Search a block of documents, given which terms each has and their shares of a score."""
    place = tree.place[terms]
    held = place >= 0
    if not tree.levels or not held.any():
        return
    rows, place, shares = rows[held], place[held], shares[held]
    order = np.argsort(_leading(rows, place, shares * tree.values.max(0)[place], len(ids)), kind="stable")
    position = np.empty(len(ids), np.int64)
    position[order] = np.arange(len(ids))
    ids, rows = ids[order], position[rows]
    leaves = np.zeros((-(-len(ids) // LEAF_DOCS), tree.values.shape[1]), tree.values.dtype)
    np.maximum.at(leaves, (rows // LEAF_DOCS, place), shares)
    levels = _upwards(leaves)
    order = np.argsort(rows, kind="stable")
    rows, place, shares = rows[order], place[order], shares[order]
    cuts = np.searchsorted(rows, np.arange(0, len(ids) + LEAF_DOCS, LEAF_DOCS))
    # Pairs of nodes, level by level; the flatter tree waits at its lowest one.
    queries, docs, q_level, d_level = np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0
    while True:
        weakest = best.weakest()[q_level]
        left, right = np.unique(queries), np.unique(docs)
        bounds = tree.levels[q_level][left] @ levels[d_level][right].T
        bound = bounds[np.searchsorted(left, queries), np.searchsorted(right, docs)]
        kept = bound >= weakest[queries]
        queries, docs, bound = queries[kept], docs[kept], bound[kept]
        if not len(queries) or (q_level == len(tree.levels) - 1 and d_level == len(levels) - 1):
            break
        if q_level < len(tree.levels) - 1:
            q_level += 1
            queries, docs = _branches(queries, docs, len(tree.levels[q_level]))
        if d_level < len(levels) - 1:
            d_level += 1
            docs, queries = _branches(docs, queries, len(levels[d_level]))
    # The likeliest batches first, so that the scores to beat rise early.
    for doc in sorted(set(docs.tolist()), key=lambda d: -bound[docs == d].max()):
        own = slice(cuts[doc], cuts[doc + 1])
        batch = np.zeros((min(LEAF_DOCS, len(ids) - doc * LEAF_DOCS), tree.values.shape[1]), tree.values.dtype)
        batch[rows[own] - doc * LEAF_DOCS, place[own]] = shares[own]
        here = docs == doc
        for query in queries[here][bound[here] >= best.weakest()[-1][queries[here]]].tolist():
            first = query * LEAF_QUERIES
            best.add(first, ids[doc * LEAF_DOCS :][:LEAF_DOCS], tree.values[first : first + LEAF_QUERIES] @ batch.T)


def _branches(nodes: np.ndarray, others: np.ndarray, n_below: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of every branch below each node with that node's partner."""
    below = (nodes[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
    others = np.repeat(others, BRANCHES)
    return below[below < n_below], others[below < n_below]


def _search(vectors: DataFrame, trees: list[QueryTree], bars: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The best documents of each partition for each query, of those that reach its bar."""
    shared = vectors.sparkSession.sparkContext.broadcast((trees, bars))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= BLOCK_DOCS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, bars = shared.value
        best = [_Best(tree, bars, k) for tree in trees]
        for block in blocks(batches):
            parts = block["terms"].to_pylist()
            rows = np.repeat(np.arange(len(parts)), [len(x) // 4 for x in parts])
            terms = np.frombuffer(b"".join(parts), "<i4")
            counts = np.frombuffer(b"".join(block["counts"].to_pylist()), "<i4").astype(np.int64)
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * block["size"].to_numpy() * n_docs // max(1, n_words)
            shares = 10**9 * counts // (1000 * counts + SATURATION * length[rows])
            for tree, found in zip(trees, best, strict=True):
                search_block(tree, found, block["id"].to_numpy(), rows, terms, shares)
        for tree, found in zip(trees, best, strict=True):
            out = [(q, i, -s) for q, own in zip(tree.names.tolist(), found.found, strict=True) for s, i in own if s < 0]
            columns = [pa.array([x[c] for x in out], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = vectors.where("length(terms) > 0").mapInArrow(run, _FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_blocks(items: DataFrame, text: str) -> Iterator[tuple[list, list[bytes]]]:
    """Names and texts of the queries in blocks of bounded size, read one partition at a time."""
    names, texts, size = [], [], 0
    for name, value in items.where(quoted(text).isNotNull()).toLocalIterator():
        if texts and size + len(value) > BLOCK_BYTES:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(bytes(value))
        size += len(value)
    if texts:
        yield names, texts


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    k: int = BEST,
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item's text.

    Terms are runs of letters and digits, A-Z in lower case.  An item's score
    sums, over its terms with repeats, a weight for how few documents have the
    term times a share that grows with its count in the document and falls with
    the document's length, all in whole numbers.  Returns ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; ties go to the smaller id.

    Null and empty texts have no terms: such items have no rows.  Documents with
    a null id take no part.  Repeated documents are ranked each by itself, and
    an item that is repeated, or whose id is null, gets rows of its own.  Items are searched in
    blocks of ``BLOCK_BYTES`` of text, one pass over the documents for each.
    """
    spark = docs.sparkSession
    kind = items.schema[item_id].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for names, texts in _query_blocks(items.select(quoted(item_id), quoted(item_text).cast("binary").alias(item_text)), item_text):
        queries = Queries(texts)
        if not len(queries.terms):
            continue
        vectors = saved(term_vectors(docs, queries, doc_id, text))
        n_docs, n_words = vectors.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
        weights = term_weights(vectors, len(queries.terms), n_docs)
        trees = [QueryTree(queries, first, weights) for first in range(0, queries.n, GROUP_QUERIES)]
        bars = np.ones(queries.n, np.int64)
        first = vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SHARE)) == 0)
        for query, score in _search(first, trees, bars, n_docs, n_words, k).where(F.col("rank") == k).select("query", "score").collect():
            bars[query] = score
        named = spark.createDataFrame(list(enumerate(names)), f"query int, item_id {kind}")
        found = _search(vectors, trees, bars, n_docs, n_words, k).join(named, "query")
        out = out.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return out


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for the text of each evaluation item."""
    return ranked_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
