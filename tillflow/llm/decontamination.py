"""Find and remove passages of evaluation sets in training documents.

The normalised word n-grams of the evaluation items form a hash set that is
broadcast.  One pass over the documents hashes every window of words, looks it
up and compares the words of each hit, so a hash collision cannot mark clean
text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import append_columns, filled_bytes, quoted, saved
from tillflow.llm.words import Words, covered_words, split_words

NGRAM = 10
#: Evaluation text of one broadcast; a larger set is searched in several.
BLOCK_BYTES = 16 << 20

#: ASCII bytes that are neither digits nor letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class NgramSet:
    """Hash set of the windows of some items, with their words and items."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], ngram: int):
        self.windows: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(dict)
        for item, text in items:
            words = _normalised(filled_bytes(pa.array([text], pa.binary())))
            size = min(ngram, len(words.starts))
            if size:
                hashes, _ = words.windows(words.hashes(), size)
                for k, value in enumerate(hashes.tolist()):
                    same = self.windows[size].setdefault(value, {})
                    same.setdefault(_text(words, k, size), set()).update([] if item is None else [item])
        self.filters = {}
        for size, found in self.windows.items():
            self.filters[size] = np.zeros(1 << 22, bool)
            self.filters[size][np.fromiter(found, np.uint64, len(found)) >> np.uint64(42)] = True

    def search(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words of the texts a window covers, and the items of each text."""
        hit = np.zeros(len(words.starts), bool)
        items: list[set[str]] = [set() for _ in range(words.n_rows)]
        hashes = words.hashes()
        for size, found in self.windows.items():
            values, whole = words.windows(hashes, size)
            likely = np.flatnonzero(self.filters[size][values >> np.uint64(42)] & whole)
            begins = []
            for k, value in zip(likely.tolist(), values[likely].tolist(), strict=True):
                named = found.get(value, {}).get(_text(words, k, size)) if value in found else None
                if named is not None:
                    begins.append(k)
                    items[words.rows[k]] |= named
            if begins:
                hit |= covered_words(np.array(begins), size, len(hit))
        return hit, items


def _normalised(texts: pa.Array) -> Words:
    return split_words(texts, SEPARATORS, lower=True)


def _text(words: Words, first: int, size: int) -> bytes:
    """The words of a window, joined by one space."""
    ends = zip(words.starts[first : first + size], words.ends[first : first + size], strict=True)
    return b" ".join(words.data[a:b].tobytes() for a, b in ends)


def _item_blocks(items: DataFrame, item_id: str, text: str):
    """The evaluation items in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    rows = items.where(quoted(text).isNotNull()).select(quoted(item_id).cast("string"), quoted(text).cast("binary"))
    for item, value in rows.toLocalIterator():
        if block and size + len(value) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, bytes(value)))
        size += len(value)
    yield block


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    ngram: int = NGRAM,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Find the words of each document that lie in a passage of an item.

    Words are runs of letters and digits, A-Z in lower case.  A passage is any
    ``ngram`` consecutive words of one item; an item of fewer words is one
    passage; an item without words, or with a null text, has none.

    Adds ``n_words``, ``hit_words`` (positions of the words, from 0, ascending)
    and ``item_ids`` (items whose passages occur, sorted as strings; one with a
    null id is searched for but not named).  A null or empty text and an empty
    item table give no hits.  Items are broadcast in blocks of ``BLOCK_BYTES`` of
    text, one pass over the documents for each, so a larger item table never
    means a larger broadcast.
    """
    kept = [c for c in docs.columns if keep is None or c in keep or c == text]
    out, found = docs.select(*map(quoted, kept)), {}
    for block in _item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(NgramSet(block, ngram))

        def mark(texts: pa.Array, shared=shared) -> list:
            words = _normalised(texts)
            hit, named = shared.value.search(words)
            bounds = np.searchsorted(words.rows, np.arange(words.n_rows + 1))
            hits = [np.flatnonzero(hit[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            return [words.counts(), hits, [sorted(x) for x in named]]

        if found:
            out = saved(out.withColumnsRenamed(found))
        out = append_columns(out, text, "n_words long, hit_words array<int>, item_ids array<string>", mark)
        if found:
            both = {new: F.array_sort(F.array_union(new, old)) for new, old in found.items()}
            out = out.withColumns(both).drop(*found.values())
        # Names that no column of the documents has.
        longest = "_" * max(map(len, kept))
        found = {name: f"{longest}{name}" for name in ("hit_words", "item_ids")}
    return out if keep is None or text in keep else out.drop(text)


def remove_contamination(docs: DataFrame, items: DataFrame, *, text: str = "text", **options) -> DataFrame:
    """The documents without the passages that they share with an item.

    Each run of hit words is cut from its first to its last character.  Columns
    and rows stay as they are; a text without hits, or null, is unchanged.
    Takes the options of :func:`find_contamination`.
    """
    others = F.struct(F.lit(0).alias("_"), *(quoted(c) for c in docs.columns if c != text))
    packed = docs.select(quoted(text).alias("text"), others.alias("document"))
    found = find_contamination(packed, items, **options).select("document", "text", "hit_words")
    schema = found.schema[:2]

    def run(batches):
        for batch in batches:
            document, texts, hits = batch.columns
            rows = zip(texts.to_pylist(), hits, strict=True)
            cleaned = pa.array([_cut(t, h.as_py()) if len(h) else t for t, h in rows], texts.type)
            yield pa.RecordBatch.from_arrays([document, cleaned], ["document", "text"])

    cleaned = found.mapInArrow(run, schema)
    fields = {c: F.col("document").getField(c) for c in docs.columns if c != text} | {text: F.col("text")}
    return cleaned.select(*(fields[c].alias(c) for c in docs.columns))


def _cut(text: str, hits: list[int]) -> str:
    value = text.encode()
    words = _normalised(filled_bytes(pa.array([value], pa.binary())))
    out, done = [], 0
    runs = np.split(np.array(hits), np.flatnonzero(np.diff(hits) > 1) + 1)
    for run in runs:
        out.append(value[done : words.starts[run[0]]])
        done = int(words.ends[run[-1]])
    return b"".join([*out, value[done:]]).decode()


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words found in evaluation passages, and the items."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_contamination(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
