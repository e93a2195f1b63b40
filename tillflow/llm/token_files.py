"""Token ids in compressed files that can be read from any document on.

Documents are encoded in the order of their ids and packed in blocks.  Each
block is compressed with a grammar (Re-Pair): frequent pairs of neighbouring
symbols become new symbols until none is left, and the block keeps the rules, how
many ids each symbol stands for, and where each document ends.  No symbol
reaches over the end of a document, so one document is decoded without the
others.  Blocks are rows of a Parquet table, so that Spark's writers commit them
whole and any store can hold them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.batches import filled_bytes, quoted, slices
from tillflow.llm.bpe import byte_letters
from tillflow.llm.vocabulary import WordCache, tokenizer_file
from tillflow.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 1 << 20
#: Most new rules in one round of replacement, and how often a pair must occur.
ROUND_RULES, LEAST_PAIRS = 4096, 24
#: New symbols start here, above any token id.
FIRST_RULE = 1 << 24

_BLOCK = (
    "part int, block int, doc_ids array<long>, n_tokens array<long>, symbol_ends array<long>, "
    "rules binary, lengths binary, symbols binary"
)
_SLOTS = 20
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class LibraryEncoder:
    """The tokenizers library, asked once for each word that recurs."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encoded_words)

    def _encoded_words(self, words: list[str]) -> Iterator[bytes]:
        """Lower-case words of Latin letters need no splitting, only the library's model."""
        plain = [_PLAIN_WORD.fullmatch(w) is not None for w in words]
        others = [w for w, p in zip(words, plain, strict=True) if not p]
        found = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize, letters = self._tokenizer.model.tokenize, dict(enumerate(byte_letters()))
        every, ends = array("I"), [0]
        for word, is_plain in zip(words, plain, strict=True):
            if is_plain:
                if not word.isascii():
                    word = word.encode().decode("latin-1").translate(letters)
                every.extend([t.id for t in tokenize(word)])
            else:
                every.extend(next(found).ids)
            ends.append(4 * len(every))
        encoded = np.array(every, "<u4").tobytes()
        return (encoded[a:b] for a, b in pairwise(ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        return self._words.encode(texts)


def compress(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules, symbols, and which symbols end a document, for the ids of a block.

    Rule k stands for a pair of ids or earlier symbols and is named ``FIRST_RULE + k``.
    Pairs are replaced until none within a document occurs ``LEAST_PAIRS`` times.
    """
    symbols, last, rules, n_rules = ids.astype(np.uint32), last.copy(), [], 0
    newest = None
    while len(symbols) > 1:
        if newest is None:
            found, whole = _fullest_slots(symbols, last)
        else:  # pairs of older symbols only get fewer
            new = symbols >= newest
            found, whole = _compared(symbols, np.flatnonzero((new[:-1] | new[1:]) & ~last[:-1])), True
        pairs, places, rule = found
        if not len(pairs):
            break
        newest = FIRST_RULE + n_rules if whole else None
        # Of overlapping pairs every second one is replaced, from the left.
        begins = np.flatnonzero(np.r_[True, np.diff(places) != 1])
        run = np.repeat(begins, np.diff(np.r_[begins, len(places)]))
        taken = (np.arange(len(places)) - run) % 2 == 0
        places, rule = places[taken], rule[taken]
        used, rule = _numbered(rule, np.bincount(rule, minlength=len(pairs)) > 0)
        symbols[places] = (FIRST_RULE + n_rules + rule).astype(np.uint32)
        last[places] = last[places + 1]
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, last = symbols[kept], last[kept]
        rules.append(pairs[used])
        n_rules += len(used)
    return np.concatenate([np.empty((0, 2), np.uint32), *rules]), symbols, last


def _numbered(rule: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted rules, and the place of each rule among them (-1 for others)."""
    used = np.flatnonzero(wanted)
    number = np.full(len(wanted), -1, np.int64)
    number[used] = np.arange(len(used))
    return used, number[rule]


def _compared(symbols: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that occur ``LEAST_PAIRS`` times at some places, where they are, and which pair is there."""
    both = symbols[places].astype(np.uint64) << np.uint64(32) | symbols[places + 1]
    values, rule, counts = np.unique(both, return_inverse=True, return_counts=True)
    used, rule = _numbered(rule, counts >= LEAST_PAIRS)
    pairs = np.stack([values[used] >> np.uint64(32), values[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
    return pairs, places[rule >= 0], rule[rule >= 0]


def _fullest_slots(symbols: np.ndarray, last: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], bool]:
    """Frequent pairs as from ``_compared``, counted by hash slot, and whether these are all.

    With over ``ROUND_RULES`` frequent slots, one pair from each of the fullest is
    taken; else all pairs in frequent slots are compared, so that none is missed.
    """
    left, right = symbols[:-1], symbols[1:]
    slots = (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D) >> np.uint32(32 - _SLOTS)
    slots = slots.astype(np.int64)
    slots[last[:-1]] = 1 << _SLOTS  # not from one document into the next
    counts = np.bincount(slots, minlength=(1 << _SLOTS) + 1)
    counts[-1] = 0
    frequent = np.flatnonzero(counts >= LEAST_PAIRS)
    if len(frequent) > ROUND_RULES:
        fullest = frequent[np.argpartition(counts[frequent], -ROUND_RULES)[-ROUND_RULES:]]
        number = np.full(len(counts), -1, np.int32)
        number[fullest] = np.arange(ROUND_RULES)
        rule = number[slots]
        places = np.flatnonzero(rule >= 0)
        rule = rule[places]
        example = np.zeros(ROUND_RULES, np.int64)
        example[rule] = places
        same = (left[places] == left[example][rule]) & (right[places] == right[example][rule])
        places, rule = places[same], rule[same]
        used, rule = _numbered(rule, np.bincount(rule, minlength=ROUND_RULES) >= LEAST_PAIRS)
        if len(used):
            pairs = np.stack([left[example[used]], right[example[used]]], 1)
            return (pairs, places[rule >= 0], rule[rule >= 0]), False
    return _compared(symbols, np.flatnonzero((counts >= LEAST_PAIRS)[slots])), True


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < FIRST_RULE else lengths[s - FIRST_RULE] for s in pair))
    return np.array(lengths, np.int64)


def decompress(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that some symbols of a block stand for."""
    begins = np.cumsum(lengths) - lengths
    spelled = np.empty(int(lengths.sum()), np.uint32)
    for begin, (left, right), length in zip(begins.tolist(), rules.tolist(), lengths.tolist(), strict=True):
        for symbol, at in ((left, begin), (right, begin + length)):
            if symbol < FIRST_RULE:
                size, value = 1, symbol
            else:
                size = int(lengths[symbol - FIRST_RULE])
                source = int(begins[symbol - FIRST_RULE])
                value = spelled[source : source + size]
            at -= size * (at != begin)
            spelled[at : at + size] = value
    ruled = symbols >= FIRST_RULE
    number = np.where(ruled, symbols - np.uint32(FIRST_RULE), 0)
    sizes = np.where(ruled, lengths[number], 1) if len(lengths) else np.ones(len(symbols), np.int64)
    ends = np.cumsum(sizes)
    out = np.repeat(symbols, sizes)
    inner = np.repeat(ruled, sizes)
    if inner.any():
        offset = np.repeat(begins[number] - (ends - sizes), sizes)
        out[inner] = spelled[(offset + np.arange(len(out)))[inner]]
    return out


def _block(part: int, number: int, doc_ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    counts = np.array([len(x) // 4 for x in encoded])
    last = np.zeros(counts.sum(), bool)
    last[np.cumsum(counts) - 1] = True
    rules, symbols, last = compress(np.frombuffer(b"".join(encoded), "<u4"), last)
    row = {
        "part": part,
        "block": number,
        "doc_ids": doc_ids,
        "n_tokens": counts,
        "symbol_ends": np.flatnonzero(last) + 1,
        "rules": rules.astype("<u4").tobytes(),
        "lengths": rule_lengths(rules).astype("<u4").tobytes(),
        "symbols": symbols.astype("<u4").tobytes(),
    }
    kinds = [pa.int32()] * 2 + [pa.list_(pa.int64())] * 3 + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds, strict=True)], list(row))


def write_token_files(
    docs: DataFrame, path: str, *, doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None
) -> None:
    """Encode every text, add ``END_ID``, and write all ids to a new folder by ascending id.

    A null or empty text has the end id only; a null id comes first.  An empty
    table gives a table without blocks.  A block holds ``BLOCK_IDS`` ids or a
    little more, a longer document a block of its own.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(LibraryEncoder(vocabulary or tokenizer_file(VOCABULARY)))
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, encoded, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            texts = filled_bytes(batch.column("text"))
            for row, stop in slices(texts):
                found = encoder.value.encode([x.as_py().decode("utf-8", "replace") for x in texts[row:stop]])
                for name, value in zip(batch.column("id")[row:stop].to_pylist(), found, strict=True):
                    ids.append(name)
                    encoded.append(value + end)
                    size += len(value) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield _block(part, number, ids, encoded)
                        number, ids, encoded, size = number + 1, [], [], 0
        if ids:
            yield _block(part, number, ids, encoded)

    rows = docs.select(quoted(doc_id).cast("long").alias("id"), quoted(text).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, _BLOCK).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the number of ids of all documents before it, ``token_ids``
    holds its ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", F.sum("n").over(Window.orderBy("part").rowsBetween(*before)).alias("part_start"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(*before))
    starts = sizes.withColumn("block_start", within).join(parts, "part")
    start = F.coalesce("part_start", F.lit(0)) + F.coalesce("block_start", F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ids = decompress(rules, lengths, np.frombuffer(row["symbols"], "<u4"))
                ends = np.cumsum(row["n_tokens"])
                values = [ids[a:b].tobytes() for a, b in zip(ends - row["n_tokens"], ends, strict=True)]
                columns = [row["doc_ids"], ends - row["n_tokens"] + row["start"], row["n_tokens"]]
                arrays = [*(pa.array(x, pa.int64()) for x in columns), pa.array(values, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "start", "n_tokens", "token_ids"])

    placed = blocks.join(starts.select("part", "block", start.alias("start")), ["part", "block"])
    return placed.mapInArrow(run, "id long, start long, n_tokens long, token_ids binary")


def decode_document(block: dict, doc_id: int) -> np.ndarray:
    """The ids of one document of a block (a row of the files), without decoding the others."""
    k = block["doc_ids"].index(doc_id)
    begin = block["symbol_ends"][k - 1] if k else 0
    rules = np.frombuffer(block["rules"], "<u4").reshape(-1, 2)
    lengths = np.frombuffer(block["lengths"], "<u4").astype(np.int64)
    return decompress(rules, lengths, np.frombuffer(block["symbols"], "<u4")[begin : block["symbol_ends"][k]])


def written_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back: place, size and checksum of each."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
