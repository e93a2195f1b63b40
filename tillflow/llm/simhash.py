"""Near-duplicate documents by SimHash, compared at the words of a covering code.

Two fingerprints that differ in few bits need a common place to meet.  The
places are anchor points: pairs of words of the binary Golay code, one for each
of two 23-bit blocks of the fingerprint.  Every 23-bit block lies within 3 bits
of exactly one code word, its home.  If two fingerprints differ in t bits, the
second lies within 3 + t bits of the home of the first, so it is enough to copy
each fingerprint to all anchors in that range and to compare homes with copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import append_columns, quoted, saved
from tillflow.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: The binary Golay code: block length, generator polynomial, covering radius.
BLOCK, GENERATOR, RADIUS = 23, 0b110001110101, 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set if more than half of the shingles' hashes set it.  A text of
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(x), HASH_SEED) for x in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


@cache
def _patterns(level: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns that lead to a code word, and where those of each remainder begin.

    Level 0 has the patterns of up to ``RADIUS`` bits, level n those of n more.
    """
    sizes = range(RADIUS + 1) if level == 0 else [RADIUS + level]
    patterns = np.array([sum(1 << b for b in bits) for n in sizes for bits in combinations(range(BLOCK), n)])
    remainders = _remainder(patterns)
    order = np.argsort(remainders, kind="stable")
    return patterns[order], np.searchsorted(remainders[order], np.arange((1 << 11) + 1))


def _remainder(blocks: np.ndarray) -> np.ndarray:
    """Remainder of each block, as a polynomial, by the generator: zero for code words."""
    rest = blocks.copy()
    for bit in range(BLOCK - 1, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - 11)
    return rest


def _code_words(blocks: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``blocks``, repeated, and the code words at that level's distance."""
    patterns, begins = _patterns(level)
    first = begins[rest := _remainder(blocks)]
    counts = begins[rest + 1] - first
    rows = np.repeat(np.arange(len(blocks)), counts)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows, blocks[rows] ^ patterns[first[rows] + place]


def anchors(fingerprints: np.ndarray, extra_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``fingerprints`` and their anchors within radius plus ``extra_bits``."""
    mask = (1 << BLOCK) - 1
    out = []
    for low in range(extra_bits + 1):
        rows, words = _code_words(fingerprints & mask, low)
        for high in range(extra_bits + 1 - low):
            again, others = _code_words(fingerprints[rows] >> BLOCK & mask, high)
            out.append((rows[again], words[again] | others << BLOCK))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def _at_anchors(nodes: DataFrame, extra_bits: int) -> DataFrame:
    """A row of ``nodes`` (``node``, ``bits``) for each anchor in range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                rows, places = anchors(part.column("bits").to_numpy(), extra_bits)
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(rows)).columns, pa.array(places)], ["node", "bits", "anchor"])

    return nodes.select("node", "bits").mapInArrow(run, "node long, bits long, anchor long")


def links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of ``nodes`` whose ``bits`` differ in at most ``max_bits``."""
    home = _at_anchors(nodes, 0).withColumnsRenamed({"node": "a", "bits": "a_bits"})
    copies = _at_anchors(nodes, max_bits).withColumnsRenamed({"node": "b", "bits": "b_bits"})
    close = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= max_bits
    return home.join(copies, (home.anchor == copies.anchor) & close & (F.col("a") < F.col("b"))).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``max_bits`` apart.

    Returns one row per row of ``docs``: its id, ``fingerprint_bits`` (long) and
    ``component_id``, the smallest id that can be reached over links.  Words are
    separated by ASCII white space and A-Z count as a-z.  Texts without words,
    null included, have fingerprint zero and are linked like any other.  An
    empty table gives no rows; a null id is kept but never names a group that
    has another id.

    Exact copies meet as one fingerprint before anything is compared, so their
    number does not matter.  Only ids and fingerprints are shuffled.
    """
    prints = append_columns(
        docs.select(quoted(doc_id).cast("long").alias("id"), quoted(text).alias("text")),
        "text",
        "fingerprint_bits long",
        lambda texts: [[fingerprint(x.as_py(), shingle_words) for x in texts]],
        keep=["id"],
    )
    prints = saved(prints)
    nodes = saved(prints.groupBy(F.col("fingerprint_bits").alias("bits")).agg(F.min("id").alias("node")))
    roots = component_roots(links(nodes, max_bits))
    grouped = nodes.join(roots, "node", "left").select(
        F.col("bits").alias("fingerprint_bits"), F.coalesce("root", "node").alias("component_id")
    )
    return prints.join(grouped, "fingerprint_bits").select(F.col("id").alias(doc_id), "fingerprint_bits", "component_id")


def keep_one_of_each_group(docs: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group.

    Takes the options of :func:`near_duplicates`.  Columns stay as they are; a
    row with a null id is kept.
    """
    groups = near_duplicates(docs, doc_id=doc_id, **options)
    others = groups.where(F.col("component_id") != quoted(doc_id)).select(quoted(doc_id).alias("other_copy"))
    return docs.join(others, quoted(doc_id) == F.col("other_copy"), "left_anti")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: SimHash fingerprint in hexadecimal, and the id of its group."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint_bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


