"""Find phrases whose words stand together more often than chance.

Phrases are paths in a weighted graph of words.  From every word an edge leads
along the longest run of up to five words that can still be frequent, so one
count per word holds the counts of all shorter phrases: a phrase occurs as often
as edges begin with it.  Where a piece of text ends, or goes on with words that
are too rare together, the edge is shorter.

1. Pairs of words are counted by hash, then the words and triples that frequent
   pairs make up; no phrase has any others.  Each hash range is summed by one
   task, which marks the frequent ones in its part of a bitmap.  Bitmaps have a
   fixed largest size; phrases that share a bit only make some edges longer than
   needed.
2. Edges are cut by the bitmap, spelled out and summed, first within each task.
3. Each phrase gets the flow of all edges that begin with it.  A phrase that
   always goes on with the same word, or always follows the same one, is part of
   that longer phrase and is left to it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.batches import BATCH_ROWS, filled_bytes, quoted, saved, slices
from tillflow.llm.words import Words, mixed, spelled, split_words

LONGEST, LEAST_COUNT, BEST = 5, 100, 2000
#: ASCII bytes at which a text is cut into pieces, and those between words.
PIECE_ENDS, BETWEEN = b".,;:!?\n\v\f\r", b" \t"
#: Text for which one task sums the hashes, and text that is split at once.
RANGE_BYTES, SLICE_BYTES = 32 << 20, 8 << 20
#: Edges that a task keeps to add equal ones to.
HELD_BYTES = 32 << 20
#: Bits of the largest bitmap (128 MB).
MOST_BITS = 30

_COUNTED = "part int, hashes binary, counts binary"
_EDGE = "lang string, phrase binary, size int, n long"


class _Pieces:
    """Words of some texts, and how far each can be read on in its piece."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        self.words: Words = split_words(texts, PIECE_ENDS + BETWEEN, lower=True)
        ends = np.zeros(256, np.int64)
        ends[np.frombuffer(PIECE_ENDS, np.uint8)] = 1
        piece = np.cumsum(ends[self.words.data])[self.words.starts] if len(self.words.starts) else np.empty(0, np.int64)
        rows = self.words.rows
        self.joined = (piece[1:] == piece[:-1]) & (rows[1:] == rows[:-1])
        self.langs = langs.dictionary_encode()
        names = self.langs.dictionary.cast(pa.large_binary())
        seeds = split_words(names, b"").hashes() if len(names) else np.empty(0, np.uint64)
        filled = np.zeros(len(names), np.uint64)
        filled[[k for k, x in enumerate(names.to_pylist()) if x]] = seeds
        self.lang = self.langs.indices.to_numpy()[rows]
        hashes = self.words.hashes()
        self.singles = mixed(hashes ^ filled[self.lang])
        self.pairs = mixed(self.singles[:-1] * np.uint64(3) + hashes[1:])
        self.triples = mixed(self.pairs[:-1] * np.uint64(3) + hashes[2:])


def _input(docs: DataFrame, lang: str, text: str) -> DataFrame:
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    named = F.coalesce(quoted(lang).cast("string"), F.lit("und"))
    return docs.where(quoted(text).isNotNull()).select(named.alias("lang"), quoted(text).cast("binary").alias("text"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Pieces]:
    """The pieces of all texts, in slices large enough for phrases to recur."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            yield from _split(held)
            held, size = [], 0
    if held:
        yield from _split(held)


def _split(batches: list[pa.RecordBatch]) -> Iterator[_Pieces]:
    table = pa.Table.from_batches(batches).combine_chunks()
    texts, langs = filled_bytes(table["text"].chunk(0)), table["lang"].chunk(0)
    for row, end in slices(texts, SLICE_BYTES):
        own = _Pieces(texts.slice(row, end - row), langs.slice(row, end - row))
        if len(own.singles):
            yield own


def frequent_bitmap(rows: DataFrame, least: int, hashes: Callable[[_Pieces], np.ndarray]) -> np.ndarray:
    """Bits of the phrases that may occur ``least`` times; a hash's first bits name its bit."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The first bits of a hash name its range; with 32 more, hashes in one range rarely meet.
    range_bits = math.ceil(math.log2(max(1, size / RANGE_BYTES)))
    # Text of this size has at most size / least frequent words, and as many pairs.
    bits = min(MOST_BITS, max(16, range_bits + 3, math.ceil(math.log2(16 * (size + 1) / least))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _pieces(batches):
            values, counts = np.unique(hashes(own) >> np.uint64(32 - range_bits), return_counts=True)
            cuts = np.searchsorted(values >> np.uint64(32), np.arange((1 << range_bits) + 1, dtype=np.uint64))
            kept = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            packed = [[x[a:b].tobytes() for _, a, b in kept] for x in (values.astype("<u4"), counts.astype("<u4"))]
            columns = [pa.array([part for part, _, _ in kept], pa.int32()), *(pa.array(x, pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "hashes", "counts"])

    def mark(table: pa.Table) -> pa.Table:
        values, counts = (np.frombuffer(b"".join(table[c].to_pylist()), "<u4") for c in ("hashes", "counts"))
        order = np.argsort(values, kind="stable")
        values = values[order]
        begins = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        frequent = values[begins[np.add.reduceat(counts[order], begins, dtype=np.int64) >= least]]
        marked = np.zeros(1 << bits - range_bits, bool)
        marked[frequent.astype(np.int64) >> 32 + range_bits - bits] = True
        return pa.table([table["part"][:1], pa.array([np.packbits(marked).tobytes()], pa.binary())], ["part", "marked"])

    out = np.zeros(1 << bits - 3, np.uint8)
    marked = rows.mapInArrow(count, _COUNTED).groupBy("part").applyInArrow(mark, "part int, marked binary")
    for part, found in marked.toLocalIterator():
        out[part * len(found) : (part + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return out


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes >> np.uint64(64 - int(len(bitmap)).bit_length() - 2)
    return (bitmap[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _frequent_pairs(own: _Pieces, bitmap: np.ndarray) -> np.ndarray:
    return own.joined & _marked(bitmap, own.pairs)


def _likely_triples(own: _Pieces, bitmap: np.ndarray) -> np.ndarray:
    """Whether three words from each on are two frequent pairs."""
    pairs = _frequent_pairs(own, bitmap)
    return pairs[:-1] & pairs[1:]


def _parts_of_pairs(own: _Pieces, bitmap: np.ndarray) -> np.ndarray:
    """Hashes of the triples made of two frequent pairs, and of the words in frequent pairs."""
    pairs = _frequent_pairs(own, bitmap)
    inside = np.r_[pairs, False] | np.r_[False, pairs]
    return np.concatenate([own.triples[_likely_triples(own, bitmap)], own.singles[inside]])


def _edges(own: _Pieces, pairs: np.ndarray, parts: np.ndarray, longest: int) -> pa.RecordBatch:
    """The edge from every word, equal ones together; without a frequent pair it has no words."""
    n = len(own.singles)
    size = _marked(parts, own.singles).astype(np.int64)
    reached = np.r_[_frequent_pairs(own, pairs), False] & (size > 0)
    size += reached
    on = np.zeros(n + longest, bool)
    on[: max(0, n - 2)] = _likely_triples(own, pairs) & _marked(parts, own.triples)
    for k in range(longest - 2):
        reached = reached & on[k : k + n]
        size += reached
    coded = spelled(own.words).dictionary_encode()
    codes = coded.indices.to_numpy()
    steps = {"lang": own.lang}
    for k in range(longest):
        steps[str(k)] = np.where(size > k, np.r_[codes[k:], np.zeros(k, codes.dtype)][:n], -1)
    edges = pa.table(steps).group_by(list(steps)).aggregate([([], "count_all")])
    places = [edges[str(k)].combine_chunks() for k in range(longest)]
    taken = [coded.dictionary.take(pc.if_else(pc.equal(x, -1), None, x)) for x in places]
    space = pa.scalar(b" ", pa.large_binary())
    columns = {
        "lang": own.langs.dictionary.take(edges["lang"].combine_chunks()),
        "phrase": pc.binary_join_element_wise(pc.fill_null(taken[0], b""), *taken[1:], space, null_handling="skip").cast(pa.binary()),
        "size": pa.array(sum(pc.is_valid(x).cast(pa.int32()).to_numpy() for x in taken), pa.int32()),
        "n": edges["count_all"].combine_chunks(),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal edges of a task as one; different ones that fill half of ``HELD_BYTES`` are passed on."""
    held, size = [], 0

    def add_up() -> list[pa.RecordBatch]:
        edges = pa.Table.from_batches(held).group_by(["lang", "phrase", "size"]).aggregate([("n", "sum")])
        edges = edges.rename_columns({"n_sum": "n"}).select(["lang", "phrase", "size", "n"])
        return edges.combine_chunks().to_batches()

    for part in parts:
        held.append(part)
        size += part.nbytes
        if size >= HELD_BYTES:
            held = add_up()
            size = sum(x.nbytes for x in held)
            if size >= HELD_BYTES // 2:
                yield from held
                held, size = [], 0
    if held:
        yield from add_up()


def _edges_of_task(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, parts: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    return _summed(_edges(own, pairs, parts, longest) for own in _pieces(batches))


def phrase_counts(docs: DataFrame, *, lang: str, text: str, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of 2 to ``longest`` words that occurs ``least`` times in its language, and their words.

    Returns ``lang``, ``phrase``, ``size`` in words and ``n``.  The phrase without
    words counts all words of the language.
    """
    rows = _input(docs, lang, text)
    share = docs.sparkSession.sparkContext.broadcast
    pairs = share(frequent_bitmap(rows, least, lambda own: own.pairs[own.joined]))
    parts = share(frequent_bitmap(rows, least, lambda own: _parts_of_pairs(own, pairs.value)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _edges_of_task(batches, pairs.value, parts.value, longest)

    spelled_out = rows.mapInArrow(run, _EDGE).withColumn("phrase", F.col("phrase").cast("string"))
    edges = spelled_out.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    begun = edges.select("lang", "phrase", "n", F.explode(F.sequence(F.lit(0), "size")).alias("size"))
    flow = begun.groupBy("lang", F.expr("substring_index(phrase, ' ', size)").alias("phrase"), "size").agg(F.sum("n").alias("n"))
    return flow.where((F.col("n") >= least) | (F.col("size") == 0))


def _words(first: Column | int, count: Column | int) -> Column:
    """Some words of ``phrase``, from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def scored_phrases(counts: DataFrame, best: int) -> DataFrame:
    """Score the phrases of a table like that of :func:`phrase_counts`, as :func:`collocations` says."""
    part = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    words = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    # A longer phrase is no more frequent, so equal counts mean that all of this one's places lie in it.
    within = F.explode(F.array(_words(1, F.col("size") - 1), _words(2, F.col("size") - 1)))
    longer = phrases.where("size > 2").select("lang", within.alias("phrase"), "a").distinct()
    own = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")
    cuts = own.select("lang", "phrase", "size", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": _words(1, F.col("cut")), "right": _words(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(words, "lang")
    score = F.expr("cast(1000 * a as decimal(19,0)) * cast(words as decimal(18,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("words").alias("n"))).alias("x")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "x.l", "x.r", "x.n", "x.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(
    docs: DataFrame, *, lang: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST
) -> DataFrame:
    """The ``best`` phrases of each language by how much more often than by chance they occur.

    Texts are cut into pieces at ``PIECE_ENDS`` and pieces into words at spaces
    and tabs; A-Z count as lower case.  A phrase has 2 to ``longest`` words of
    one piece and occurs ``least`` times or more (``a``).  With its parts
    occurring ``l`` and ``r`` times among ``n`` words, its score is
    floor(1000 a n / (l r)) at the cut that gives the lowest, the earliest of
    equal ones.  A phrase that only occurs within one longer phrase of the same
    count is left out for that.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go to the higher ``a``, then to the phrase first in byte
    order.  A null language is ``und``, a null or empty text has no words, every
    repeated row counts, an empty table gives no rows.
    """
    counts = saved(phrase_counts(docs, lang=lang, text=text, longest=longest, least=least))
    return scored_phrases(counts, best)


def collocations_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
