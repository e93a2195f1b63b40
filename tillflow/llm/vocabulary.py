"""Read tokenizer files, and look up the tokens of words that recur."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

#: Entries kept per process, about 150 bytes each.
CACHED_WORDS = 400_000

# Unicode white space; str.split() also splits at four control characters.
_CONTROLS = re.compile("[\x1c-\x1f]")
_NOT_SPACE = re.compile("[^\t-\r \x85\xa0  -     　]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file in ``folder``, by default that in TOKENIZER_DIR."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read()

#: ASCII marks between a letter and white space; an apostrophe may belong to the letter.
_LAST_MARKS = re.compile(r"([!-&(-/:-@\[-`{-~](?<=[a-zß-öø-ÿ].)[!-/:-@\[-`{-~]*)(?!\S)")


def words_of(text: str) -> list[str]:
    """Words that have the tokens of ``text`` when they are encoded one by one.

    This holds for a vocabulary of lower-case text whose tokens reach neither
    over white space nor from a letter into a mark.  Lower case and a space
    before last marks leave fewer different words; texts in which they could
    change a token (special tokens, letters outside Latin-1) are only split.
    """
    if "<" in text or _CONTROLS.search(text):
        return _NOT_SPACE.findall(text)
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.split()
    return _LAST_MARKS.sub(r" \1", text.lower()).split()


class WordCache:
    """The tokens of words, made once for all new words of some texts."""

    def __init__(self, make: Callable[[list[str]], Iterable[bytes]], limit: int = CACHED_WORDS):
        self.make, self.limit, self.known = make, limit, {}

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each of some different words, as little-endian 32-bit numbers."""
        found = list(map(self.known.get, words))
        places = [k for k, ids in enumerate(found) if ids is None]
        new = [words[k] for k in places]
        for k, word, ids in zip(places, new, self.make(new), strict=True):
            found[k] = self.known[word] = ids
        if len(self.known) > self.limit:
            # What these texts have is the likeliest to come again.
            self.known = dict(zip(words, found, strict=True))
        return found

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text, in the same form."""
        words = [words_of(x) for x in texts]
        places = pa.array(chain.from_iterable(words), pa.large_string()).dictionary_encode()
        found = self.look_up(places.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins, places = np.cumsum(sizes) - sizes, places.indices.to_numpy()
        ends = np.cumsum(sizes[places])
        sources = np.repeat(begins[places] - ends + sizes[places], sizes[places])
        out = ids[sources + np.arange(len(sources))].tobytes()
        stops = np.r_[0, ends][np.cumsum([0, *map(len, words)])] * 4
        return [out[a:b] for a, b in pairwise(stops.tolist())]
