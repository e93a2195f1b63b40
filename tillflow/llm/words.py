"""Words, word hashes and windows of many texts at once, as numpy arrays."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.batches import buffer_and_offsets

#: ASCII white space: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_CHUNK = 1 << 19
_SUMMED = 128
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    powers = np.full(_CHUNK + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts: byte ranges in ``data`` and the row of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    n_rows: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process.

        Sums of powers can be alike for long words of two letters, so words
        of over ``_SUMMED`` bytes get a cryptographic hash.
        """
        out = np.empty(len(self.starts), np.uint64)
        first = 0
        while first < len(out):
            low = self.starts[first]
            last = int(np.searchsorted(self.ends, low + _CHUNK, "right"))
            if last <= first:  # a word longer than a chunk
                first += 1
                continue
            part = self.data[low : self.ends[last - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
            starts, ends = self.starts[first:last] - low, self.ends[first:last] - low
            out[first:last] = (sums[ends] - sums[starts]) * _INVERSES[starts]
            first = last
        for k in np.flatnonzero(self.ends - self.starts > _SUMMED):
            word = self.data[self.starts[k] : self.ends[k]].tobytes()
            out[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mixed(out)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether one text holds them all."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = out * np.uint64(_BASE) + hashes[k : k + n]
        return mixed(out), self.rows[:n] == self.rows[size - 1 :]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Maximal runs of bytes that are not ``separators``; ``lower`` maps A-Z to a-z."""
    data, offsets = buffer_and_offsets(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    between = np.zeros(256, bool)
    between[np.frombuffer(separators, np.uint8)] = True
    inside = ~between[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = True
    edge[1:-1] = ~inside[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(inside & edge[:-1])
    edge[:-1] = ~inside
    edge[offsets] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    return Words(data, starts, ends, rows, len(texts))


def covered_words(begins: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that starts at one of ``begins``."""
    opened = np.bincount(begins, minlength=n_words + 1)
    closed = np.bincount(np.minimum(begins + size, n_words), minlength=n_words + 1)
    return np.cumsum(opened - closed)[:-1] > 0


def spelled(words: Words) -> pa.Array:
    """Every word itself, as an Arrow array of binary values."""
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    letters = words.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    offsets = np.zeros(len(words.starts) + 1, np.int64)
    np.cumsum(words.ends - words.starts, out=offsets[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
