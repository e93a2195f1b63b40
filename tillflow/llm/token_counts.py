"""Count greedy longest-match tokens in linear time, without building them.

The vocabulary becomes a trie.  Each node has a failure link to the state that
is left once the longest tokens of its string are taken off, and the number of
tokens taken.  A word is read once, letter by letter; where the trie has no way
on, the link is followed and its number added.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.batches import append_columns
from tillflow.llm.bpe import byte_letters
from tillflow.llm.vocabulary import CACHED_WORDS, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"


class MatchAutomaton:
    """Numbers of longest-match tokens of words over a vocabulary of byte strings."""

    def __init__(self, tokens: Iterable[bytes]):
        self.tokens = [t for t in tokens if t]

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens}

    @cached_property
    def _links(self) -> tuple[dict[int, int], list[int], list[int]]:
        """Ways from node and letter, each node's failure link (-1: none), tokens it takes."""
        ways, depth_first, final = {}, [], [False]
        for token in self.tokens:
            node = 0
            for letter in token:
                key = node << 8 | letter
                if key not in ways:
                    ways[key] = len(final)
                    depth_first.append((node, letter))
                    final.append(False)
                node = ways[key]
            final[node] = True
        children = [[] for _ in final]
        for node, letter in depth_first:
            children[node].append(letter)
        links, taken = [-1] * len(final), [0] * len(final)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for letter in children[node]:
                child = ways[node << 8 | letter]
                queue.append(child)
                if final[child]:
                    links[child], taken[child] = 0, 1
                    continue
                state, count = links[node], taken[node]
                while state >= 0 and state << 8 | letter not in ways:
                    count += taken[state]
                    state = links[state]
                if state >= 0:
                    links[child], taken[child] = ways[state << 8 | letter], count
        return ways, links, taken

    def count(self, word: bytes) -> int:
        """Tokens of the word; one that the vocabulary cannot spell is a single token."""
        ways, links, taken = self._links
        state = count = 0
        for letter in word:
            while (following := ways.get(state << 8 | letter)) is None:
                count += taken[state]
                state = links[state]
                if state < 0:
                    return 1
            state = following
        while state > 0:
            count += taken[state]
            state = links[state]
        return count if state == 0 else 1

    @cached_property
    def _known(self) -> dict[bytes, int]:
        return {}

    def count_words(self, texts: list[list[bytes]]) -> list[int]:
        """Tokens of texts in words that follow a space; recurring words are counted once."""
        known, wanted = self._known, set().union(*texts)
        if len(known) > CACHED_WORDS:
            known.clear()
        known.update((w, self.count(b" " + w)) for w in wanted.difference(known))
        return [sum(map(known.__getitem__, x)) for x in texts]


def vocabulary_tokens(vocabulary: str) -> list[bytes]:
    """The tokens of a byte-level tokenizer file, without its special ones."""
    content = json.loads(vocabulary)
    special = {t["content"] for t in content["added_tokens"]}
    value = {letter: b for b, letter in enumerate(byte_letters())}
    return [bytes(map(value.__getitem__, t)) for t in content["model"]["vocab"] if t not in special]


def count_tokens(
    docs: DataFrame, *, text: str = "text", tokens: Iterable[bytes] | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to each document.

    Words are separated by ASCII white space and matched with one space before
    them.  Null and empty texts have neither.  ``tokens`` is the vocabulary, by
    default that of ``VOCABULARY`` in the tokenizer folder.
    """
    vocabulary = vocabulary_tokens(tokenizer_file(VOCABULARY)) if tokens is None else tokens
    automaton = docs.sparkSession.sparkContext.broadcast(MatchAutomaton(vocabulary))

    def run(texts: pa.Array) -> list:
        words = [x.as_py().split() for x in texts]
        return [list(map(len, words)), automaton.value.count_words(words)]

    return append_columns(docs, text, "n_words long, n_tokens long", run, keep)


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words and longest-match tokens."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
