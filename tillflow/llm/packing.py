"""Pack documents into training sequences of a fixed length, in their order.

The tokens of all documents follow each other, and sequences are windows of
that row.  Dynamic programming chooses where windows end: at the end of a
document for free, after a sentence at a small cost, elsewhere at a larger one,
so that padding and cuts together cost least.  The best window before a place
is the cheapest beginning within reach, which a monotone queue always has at
its head.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import BATCH_ROWS, filled_bytes, quoted, slices
from tillflow.llm.token_files import LibraryEncoder
from tillflow.llm.vocabulary import tokenizer_file

VOCABULARY = "word_bpe_49k.json"
LENGTH, END_ID = 4096, 2
#: What a cut after a sentence or within one costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 8, 24
#: A sentence longer than this may be cut after every so many tokens.
INNER_STEP = 32
#: Tokens for which windows are chosen at once.
BLOCK_TOKENS = 1 << 20

_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


def sentence_ends(vocabulary: str) -> np.ndarray:
    """For each token id, whether the token ends a sentence."""
    tokens = json.loads(vocabulary)["model"]["vocab"]
    out = np.zeros(max(tokens.values()) + 1, bool)
    out[[i for token, i in tokens.items() if _SENTENCE_END.search(token)]] = True
    return out


def cutting_places(ends_sentence: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, from 0 on, and what a cut there costs."""
    size = int(doc_ends[-1])
    costs = np.full(size + 1, -1)
    costs[1:][ends_sentence] = SENTENCE_CUT
    costs[doc_ends] = costs[0] = 0
    places = np.flatnonzero(costs >= 0)
    steps = (np.diff(places) - 1) // INNER_STEP
    inner = np.repeat(places[:-1] - INNER_STEP * (np.cumsum(steps) - steps), steps)
    costs[inner + INNER_STEP * np.arange(1, len(inner) + 1)] = INNER_CUT
    places = np.flatnonzero(costs >= 0)
    return places, costs[places]


def cheapest_windows(places: list[int], costs: list[int], length: int) -> tuple[list[int], list[int], list[int]]:
    """For each place, where the window that ends there best begins, as indexes.

    Also returns what all windows up to each place cost, the place itself added,
    and the places at which a window that ends later may begin.
    """
    begins, totals = [0] * len(places), [0] * len(places)
    queue = deque([0])
    for k in range(1, len(places)):
        while places[queue[0]] < places[k] - length:
            queue.popleft()
        begins[k] = queue[0]
        total = totals[k] = totals[queue[0]] + length + costs[k]
        while queue and totals[queue[-1]] >= total:
            queue.pop()
        queue.append(k)
    return begins, totals, list(queue)


def chosen_windows(places: np.ndarray, costs: np.ndarray, length: int, whole: bool) -> list[int]:
    """Ends of the cheapest windows, from the first place on.

    With more tokens to come (not ``whole``) these are the windows that will be
    right whatever follows: those before the place where all ways on meet.
    """
    places = places.tolist()
    begins, totals, ways = cheapest_windows(places, costs.tolist(), length)
    tail = []
    if whole:
        reach = range(bisect_left(places, places[-1] - length), len(places) - 1)
        tails = {k: tail_windows(places[-1] - places[k], length) for k in reach}
        k = min(reach, key=lambda k: (totals[k] - places[k] + tails[k][0], k))
        tail = [places[k] + end for end in tails[k][1]]
    elif len(ways) == 1:
        k = begins[ways[0]]
    else:
        late, met = ways[-1], set(ways)
        while len(met) > 1:
            last = max(met)
            met.remove(last)
            met.add(begins[last])
        # Ways that never meet, as in one endless sentence: take the best so far.
        k = met.pop() or begins[late]
    ends = []
    while k:
        ends.append(places[k])
        k = begins[k]
    return ends[::-1] + tail


def tail_windows(size: int, length: int) -> tuple[int, list[int]]:
    """Cost and ends of the windows for the last tokens: powers of two need no padding."""
    powers = [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]
    cut = INNER_CUT * (len(powers) - 1)
    return (length - size, [size]) if length - size <= cut else (cut, np.cumsum(powers).tolist())


class _Packer:
    """Tokens of one task that are not in a sequence yet."""

    def __init__(self, ends_sentence: np.ndarray, length: int, first_sequence: int):
        self.ends_sentence, self.length, self.sequence = ends_sentence, length, first_sequence
        self.ids, self.parts, self.size = [], [], 0

    def add(self, doc_id: int | None, ids: bytes, start: int = 0, doc_tokens: int | None = None) -> None:
        """Take in a document, or what is left of it from its token ``start`` on."""
        size = len(ids) // 4
        self.ids.append(ids)
        self.parts.append((doc_id, start, size, doc_tokens or size))
        self.size += size

    def packed(self, whole: bool) -> pa.RecordBatch:
        """Pieces of finished sequences; with ``whole``, of all that is left."""
        data, parts = b"".join(self.ids), self.parts
        ids = np.frombuffer(data, "<u4")
        doc_ends = np.cumsum([size for _, _, size, _ in parts])
        known = ids < len(self.ends_sentence)
        places, costs = cutting_places(known & self.ends_sentence[np.where(known, ids, 0)], doc_ends)
        ends = chosen_windows(places, costs, self.length, whole)
        self.ids, self.parts, self.size = [], [], 0
        bounds = np.union1d([0, *ends], doc_ends[doc_ends < ends[-1]])
        docs = np.searchsorted(doc_ends, bounds[:-1], "right")
        windows = np.searchsorted(ends, bounds[:-1], "right")
        window_begins = np.array([0, *ends])
        doc_begins = np.r_[0, doc_ends]
        rows = []
        for (a, b), doc, window in zip(pairwise(bounds.tolist()), docs.tolist(), windows.tolist(), strict=True):
            doc_id, start, _, doc_tokens = parts[doc]
            start += a - int(doc_begins[doc])
            rows.append((doc_id, start, b - a, doc_tokens, self.sequence + window, a - int(window_begins[window]), data[4 * a : 4 * b]))
        self.sequence += len(ends)
        for doc in range(int(np.searchsorted(doc_ends, ends[-1], "right")), len(parts)):
            doc_id, start, _, doc_tokens = parts[doc]
            a = max(int(doc_begins[doc]), ends[-1])
            self.add(doc_id, data[4 * a : 4 * int(doc_ends[doc])], start + a - int(doc_begins[doc]), doc_tokens)
        names = [field.split()[0] for field in _PIECE.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)


def pack_documents(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, vocabulary: str | None = None
) -> DataFrame:
    """Pack the tokens of all documents, each followed by ``END_ID``, into sequences.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its place in
    the document), ``length``, ``doc_tokens`` (tokens of the whole document),
    ``sequence_id``, ``offset`` (its place in the sequence) and ``token_ids``
    (little-endian unsigned 32-bit numbers).  Every token is in one piece.

    A sequence has at most ``length`` tokens and is padded to that, unless its
    size is a power of two: the last tokens of a partition go to such sequences
    where padding would cost more.  Documents keep the order in which
    the table's partitions hold them, and nothing is shuffled.

    A null or empty text has the end id only, repeated rows are packed each by
    itself, a null id stays null, an empty table gives no rows.
    """
    content = vocabulary or tokenizer_file(VOCABULARY)
    shared = docs.sparkSession.sparkContext.broadcast((LibraryEncoder(content), sentence_ends(content)))
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends_sentence = shared.value
        packer = _Packer(ends_sentence, length, TaskContext.get().partitionId() << 32)
        for batch in batches:
            texts = filled_bytes(batch.column(1))
            for row, stop in slices(texts):
                found = encoder.encode([x.as_py().decode("utf-8", "replace") for x in texts[row:stop]])
                for name, ids in zip(batch.column(0)[row:stop].to_pylist(), found, strict=True):
                    packer.add(name, ids + end)
                if packer.size >= BLOCK_TOKENS:
                    yield packer.packed(False)
        if packer.size:
            yield packer.packed(True)

    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return docs.select(quoted(doc_id).cast("long"), quoted(text).cast("binary")).mapInArrow(run, _PIECE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
