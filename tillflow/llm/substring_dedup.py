"""Remove passages that already stand in an earlier document.

A passage is any run of 13 words that also starts in a document with a smaller
id.  Three exchanges find them all without shuffling every window:

1. Each window is represented by its anchor, the smallest hash among its
   5-word phrases.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs.  Anchors that occur in one document only are done.
2. The windows of the other anchors are confirmed by their own hash, which
   gives the first document of each recurring passage.
3. Every shard of documents compiles its confirmed passages into Aho-Corasick
   automata and streams all its texts through them.  Passages overlap where a
   longer text recurs; of those, it takes as many as cover all words.

Documents are dealt to shards by id, and passages to buckets by hash; there are
more of both the more text there is, so that each fits one task.  A shard
names a passage once however often it holds it, so the commonest phrase is no
larger for a bucket than the number of shards.
"""

from __future__ import annotations

import math
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import filled_bytes, quoted
from tillflow.llm.words import Words, covered_words, split_words

WINDOW, PHRASE = 13, 5
#: Text that one bucket of shards holds at most on average, in bytes.
BUCKET_BYTES = 32 << 20
#: Passages in one automaton, which takes about 2 kB for each.
AUTOMATON_PASSAGES = 50_000

_NAMED = "bucket int, shard int, hashes binary, firsts binary, lasts binary"
_RECURRING = "shard int, hashes binary, firsts binary"


class _Shard:
    """Texts of one shard in order of their ids, with their words and windows."""

    def __init__(self, table: pa.Table, window: int, phrase: int):
        ids = table.column("id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.table, self.ids = table.take(pa.array(order)), ids[order]
        self.texts = filled_bytes(self.table.column("text").combine_chunks())
        self.words: Words = split_words(self.texts)
        self.hashes = self.words.hashes()
        self.windows, self.whole = self.words.windows(self.hashes, window)
        phrases, _ = self.words.windows(self.hashes, phrase)
        self.anchors = phrases[: len(self.windows)].copy()
        for k in range(1, window - phrase + 1):
            np.minimum(self.anchors, phrases[k : k + len(self.anchors)], out=self.anchors)

    def named(self, shard: int, buckets: int, values: np.ndarray, begins: np.ndarray) -> pa.Table:
        """Each distinct value with its first and last document, packed by bucket."""
        ids = self.ids[self.words.rows[begins]]
        order = np.argsort(values, kind="stable")
        values, ids = values[order], ids[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
        last = np.r_[first[1:], len(values)][: len(first)] - 1
        values, firsts, lasts = values[first], ids[first], ids[last]
        bucket = (values >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
        rows = [(b, order[lo:hi]) for b, (lo, hi) in enumerate(zip(cuts, cuts[1:], strict=False)) if hi > lo]
        return pa.table(
            {
                "bucket": pa.array([b for b, _ in rows], pa.int32()),
                "shard": pa.array([shard] * len(rows), pa.int32()),
                **{
                    name: pa.array([part[x].tobytes() for _, x in rows], pa.binary())
                    for name, part in (("hashes", values), ("firsts", firsts), ("lasts", lasts))
                },
            }
        )


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def _recurring(table: pa.Table, later_only: bool) -> pa.Table:
    """Of one bucket, the values of two or more documents, for the shards that hold them."""
    parts = _unpacked(table.column("hashes"), np.uint64)
    values = np.concatenate(parts)
    firsts, lasts = (np.concatenate(_unpacked(table.column(c), np.int64)) for c in ("firsts", "lasts"))
    shards = np.repeat(table.column("shard").to_numpy(), [len(x) for x in parts])
    order = np.argsort(values, kind="stable")
    values, firsts, lasts, shards = values[order], firsts[order], lasts[order], shards[order]
    begins = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    group = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(values)]))
    first, last = np.minimum.reduceat(firsts, begins)[group], np.maximum.reduceat(lasts, begins)[group]
    wanted = np.flatnonzero((lasts if later_only else last) > first)
    wanted = wanted[np.argsort(shards[wanted], kind="stable")]
    names, cuts = np.unique(shards[wanted], return_index=True)
    rows = np.split(wanted, cuts[1:]) if len(names) else []
    return pa.table(
        {
            "shard": pa.array(names, pa.int32()),
            "hashes": pa.array([values[x].tobytes() for x in rows], pa.binary()),
            "firsts": pa.array([first[x].tobytes() for x in rows], pa.binary()),
        }
    )


def _looked_up(values: np.ndarray, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in a shard's packed rows, and the first document of each."""
    known = np.concatenate([np.empty(0, np.uint64), *_unpacked(found.column("hashes"), np.uint64)])
    firsts = np.concatenate([np.empty(0, np.int64), *_unpacked(found.column("firsts"), np.int64)])
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    order = np.argsort(known)
    place = np.minimum(np.searchsorted(known, values, sorter=order), len(known) - 1)
    return known[order[place]] == values, firsts[order[place]]


def spaced(places: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Of windows at ascending ``places`` in texts ``rows``, some that cover the same words.

    Windows that begin at neighbouring words overlap, so of each such run every
    ``window``-th and the last are enough.
    """
    begins = np.r_[True, (np.diff(places) > 1) | (rows[1:] != rows[:-1])][: len(places)]
    step = places - places[begins][np.cumsum(begins) - 1]
    return places[(step % window == 0) | np.r_[begins[1:], True][: len(places)]]


def _locate(shard: _Shard, begins: np.ndarray, firsts: np.ndarray, window: int) -> np.ndarray:
    """Words covered by passages of earlier documents, found by automata.

    ``begins`` has a place of each passage, ``firsts`` its first document.  Each
    word is spelled with two letters of a small alphabet, because an automaton
    looks through the ways on from a state one by one.
    """
    covered = np.zeros(len(shard.hashes), bool)
    rows = shard.words.rows
    distinct, number = np.unique(shard.hashes, return_inverse=True)
    for start in range(0, len(begins), AUTOMATON_PASSAGES):
        some, first = begins[start : start + AUTOMATON_PASSAGES], firsts[start : start + AUTOMATON_PASSAGES]
        code = np.zeros(len(distinct), np.int64)
        for k in range(window):
            code[number[some + k]] = 1
        code = np.cumsum(code) * code
        base = math.isqrt(int(code.max())) + 1
        code = code[number]
        # Of words that no passage has, one stands for all that follow each other.
        streamed = np.flatnonzero((code > 0) | np.r_[True, code[:-1] > 0])
        code = code[streamed]
        letters = np.stack([code // base + 1, code % base + base + 2], 1)
        letters[code == 0] = 2 * base + 3
        spelled = letters.astype("<u4").tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for k, place in enumerate(np.searchsorted(streamed, some).tolist()):
            automaton.add_word(spelled[place * 2 : (place + window) * 2], k)
        automaton.make_automaton()
        found = np.array(list(automaton.iter(spelled)), np.int64).reshape(-1, 2)
        last = streamed[found[:, 0] // 2]
        begin = last - window + 1
        earlier = (rows[begin] == rows[last]) & (first[found[:, 1]] < shard.ids[rows[last]])
        covered |= covered_words(begin[earlier], window, len(covered))
    return covered


def remove_repeated_passages(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, phrase: int = PHRASE
) -> DataFrame:
    """Cut every run of ``window`` words that also starts in a document with a smaller id.

    Returns one row per row of ``docs``: its id, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space.  Words are separated
    by ASCII white space and compared as they are.  Runs are judged on the
    input, so a passage stays in its first document only.  A null text counts as
    empty and gives an empty one, shorter texts than ``window`` stay whole, an
    empty table gives no rows.  A null id counts as larger than any other; rows
    with equal ids do not remove anything from one another.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(quoted(text)))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), text_bytes // BUCKET_BYTES + 1)
    shards = 2 * buckets
    dealt = docs.select(
        F.pmod(F.xxhash64(quoted(doc_id)), F.lit(shards)).cast("int").alias("shard"),
        quoted(doc_id).cast("long").alias("id"),
        quoted(text).cast("binary").alias("text"),
    ).repartition(buckets, "shard")

    def anchors(table: pa.Table) -> pa.Table:
        own = _Shard(table, window, phrase)
        begins = np.flatnonzero(own.whole)
        values = own.anchors[begins]
        new = np.r_[True, (values[1:] != values[:-1]) | (own.words.rows[begins[1:]] != own.words.rows[begins[:-1]])]
        begins = begins[new[: len(begins)]]
        return own.named(table.column("shard")[0].as_py(), buckets, own.anchors[begins], begins)

    def windows(table: pa.Table, found: pa.Table) -> pa.Table:
        own = _Shard(table, window, phrase)
        begins = np.flatnonzero(own.whole & _looked_up(own.anchors, found)[0])
        shard = table.column("shard")[0].as_py() if len(table) else 0
        return own.named(shard, buckets, own.windows[begins], begins)

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        own = _Shard(table, window, phrase)
        inside, firsts = _looked_up(own.windows, found)
        texts = own.words.rows[: len(own.windows)]
        places = np.flatnonzero(inside & own.whole & (firsts < own.ids[texts]))
        places = spaced(places, texts[places], window)
        _, once = np.unique(own.windows[places], return_index=True)
        covered = _locate(own, places[once], firsts[places[once]], window)
        bounds = np.searchsorted(own.words.rows, np.arange(len(own.texts) + 1))
        removed, kept = [], []
        for value, a, b in zip(own.texts, bounds, bounds[1:], strict=False):
            gone = covered[a:b]
            removed.append(int(gone.sum()))
            words = value.as_py().split()
            kept.append(b" ".join(compress(words, ~gone) if removed[-1] else words))
        return pa.table(
            {
                "id": own.table.column("id"),
                "n_words": pa.array(np.diff(bounds), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    by_shard = dealt.groupBy("shard")
    common = by_shard.applyInArrow(anchors, _NAMED).groupBy("bucket").applyInArrow(lambda t: _recurring(t, False), _RECURRING)
    passages = by_shard.cogroup(common.groupBy("shard")).applyInArrow(windows, _NAMED)
    confirmed = passages.groupBy("bucket").applyInArrow(lambda t: _recurring(t, True), _RECURRING)
    kept = by_shard.cogroup(confirmed.groupBy("shard")).applyInArrow(
        remove, "id long, n_words long, n_removed long, kept_text string"
    )
    return kept.withColumnRenamed("id", doc_id)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
