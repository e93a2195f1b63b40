"""Byte-pair encoding and decoding with an index of where each pair occurs.

Encoding merges all new words of a batch together.  An index maps each pair of
neighbouring tokens to its positions; the ranks of the pairs that occur are
taken in ascending order, each merge is applied at all its positions, and only
the lists of the pairs beside them change.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import normalizers

from tillflow.llm.batches import append_columns
from tillflow.llm.vocabulary import WordCache, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Pieces merged together; their index takes about 200 bytes a letter.
MERGED_PIECES = 5_000

#: Composed and lower case; Python treats some newer letters and marks differently.
_NORMAL = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
#: How the vocabulary's text is split: endings, letters, single digits, the rest.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PairEncoder:
    """A BPE vocabulary with word ends, lower case and no white space."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary

    def __getstate__(self) -> dict:
        return {"vocabulary": self.vocabulary}

    @cached_property
    def _tables(self) -> dict:
        model = json.loads(self.vocabulary)
        ids = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        merges = {}
        for rank, (a, b) in enumerate(model["model"]["merges"]):
            merges[ids[a] << 32 | ids[b]] = rank << 32 | ids[a + b]
        letters = byte_letters()
        return {
            "inner": [ids[x] for x in letters],
            "final": [ids[x + WORD_END] for x in letters],
            "merges": merges,
            "special": special,
            "split": re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None,
            "tokens": {i: t for t, i in (ids | special).items()},
        }

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._encoded_words)

    def _merged(self, pieces: list[str]) -> Iterator[bytes]:
        for k in range(0, len(pieces), MERGED_PIECES):
            yield from self._merged_together(pieces[k : k + MERGED_PIECES])

    def _merged_together(self, pieces: list[str]) -> list[bytes]:
        """Encoded ids of each piece, by merging all pieces at once."""
        inner, final, merges = (self._tables[k] for k in ("inner", "final", "merges"))
        symbols, begins = [-1], []
        for piece in pieces:
            value = piece.encode()
            begins.append(len(symbols))
            symbols += [inner[b] for b in value[:-1]]
            symbols += [final[value[-1]], -1]
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        places = defaultdict(list)
        for k in range(1, len(symbols) - 1):
            places[symbols[k] << 32 | symbols[k + 1]].append(k)
        active = [(merges[pair], pair) for pair in places if pair in merges]
        heapq.heapify(active)
        while active:
            merge, pair = heapq.heappop(active)
            left, right, made = pair >> 32, pair & 0xFFFFFFFF, merge & 0xFFFFFFFF
            for k in sorted(places.pop(pair, ())):
                gone = after[k]
                if symbols[k] != left or symbols[gone] != right:
                    continue
                symbols[k], symbols[gone] = made, -2
                following = after[k] = after[gone]
                before[following] = k
                for place, new in ((before[k], symbols[before[k]] << 32 | made), (k, made << 32 | symbols[following])):
                    if new in merges:
                        if new not in places:
                            heapq.heappush(active, (merges[new], new))
                        places[new].append(place)
        out = []
        for k in begins:
            ids = []
            while symbols[k] >= 0:
                ids.append(symbols[k])
                k = after[k]
            out.append(np.array(ids, "<u4").tobytes())
        return out

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """Ids of words between white space, as little-endian 32-bit numbers."""
        special, split = self._tables["special"], self._tables["split"]
        parts = []
        for word in words:
            if word.isascii() and word.isalpha():
                parts.append([word.lower()])
                continue
            texts = split.split(word) if split and "<" in word else [word]
            pieces = []
            for text in texts:
                if text in special:
                    pieces.append(text)
                elif text:
                    pieces += _PIECES.findall(_NORMAL.normalize_str(text))
            parts.append(pieces)
        new = list(set(chain.from_iterable(parts)).difference(special))
        known = dict(zip(new, self._merged(new), strict=True))
        known |= {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        return [b"".join([known[p] for p in x]) for x in parts]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit numbers."""
        return self._words.encode(texts)

    def decode(self, ids: bytes) -> str:
        """The tokens of encoded ids, special ones included, joined by one space."""
        return " ".join(map(self._tables["tokens"].__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(
    docs: DataFrame,
    *,
    text: str = "text",
    vocabulary: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` (binary) and ``decoded`` to each document.

    ``token_ids`` are little-endian unsigned 32-bit numbers; ``decoded`` is made
    from them.  Null and empty texts have no tokens and decode to an empty text.
    Special tokens that stand in a text are recognised.  ``vocabulary`` is the
    content of a tokenizer file, by default that of ``VOCABULARY``.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(PairEncoder(vocabulary or tokenizer_file(VOCABULARY)))

    def run(texts: pa.Array) -> list:
        ids = encoder.value.encode([x.as_py().decode("utf-8", "replace") for x in texts])
        return [[len(x) // 4 for x in ids], ids, [encoder.value.decode(x) for x in ids]]

    return append_columns(docs, text, "n_tokens long, token_ids binary, decoded string", run, keep)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: tokens, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode_and_decode(docs, keep=["doc_id"]).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
