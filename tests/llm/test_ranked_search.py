"""Ranked search against scoring every pair, on texts made up here."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tillflow.llm import ranked_search


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs: list, items: list, k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, own in counts:
            score = 0
            for t in terms(text):
                if t in own:
                    length = 25 + 75 * own.total() * n_docs // n_words
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (10**9 * own[t] // (1000 * own[t] + 8 * length))
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("small", [False, True])
def test_same_as_scoring_every_pair(spark, monkeypatch, small):
    if small:  # several blocks and groups of items
        for name, value in {"GROUP_QUERIES": 13, "BLOCK_BYTES": 1500, "FIRST_SHARE": 4}.items():
            monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "kmpst" for b in ["a", "en", "ol", "é", "É", "X", "1", "ir", "un"]]
    prose = lambda n: "".join(w + rng.choice(" .-\n") for w in rng.choices(words, [1 / k for k in range(1, 46)], k=n))
    docs = [(k, prose(rng.randint(1, 60))) for k in range(700)]
    items = [(k, prose(rng.randint(1, 9))) for k in range(60)]
    docs += [(k + 700, items[k % 9][1] + docs[k][1]) for k in range(40)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "ka " * 20000), (3, docs[3][1]), (None, docs[4][1])]
    items += [(60, None), (61, ""), (62, "unseen"), (None, "ka ka men"), (5, items[5][1]), (63, docs[7][1] * 40)]
    columns = "text string, rank int, score string"
    table = spark.createDataFrame([(k, t, 1, "s") for k, t in docs], f"doc_id long, {columns}").repartition(3)
    wanted = spark.createDataFrame([(str(k) if k is not None else None, t, 1, "s") for k, t in items], f"item_id string, {columns}")
    found = ranked_search.ranked_documents(table, wanted)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    expected = brute_force(docs, [(str(k) if k is not None else None, t) for k, t in items], 10)
    order = lambda rows: sorted(rows, key=lambda r: (str(r[0]), *r[1:]))
    assert order(map(tuple, found.collect())) == order(expected)
    assert ranked_search.ranked_documents(table.limit(0), wanted).count() == 0
    assert ranked_search.ranked_documents(table, wanted.limit(0)).count() == 0


def test_trees_of_many_levels_miss_nothing(monkeypatch):
    for name, value in {"LEAF_QUERIES": 2, "LEAF_DOCS": 4, "BRANCHES": 3}.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = np.random.default_rng(7)
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join(rng.choice(words, rng.integers(1, 6))).encode() for _ in range(45)]
    queries = ranked_search.Queries(texts)
    weights = rng.integers(0, 50, len(queries.terms)) ** 2
    tree = ranked_search.QueryTree(queries, 0, weights)
    best = ranked_search._Best(tree, np.ones(45, np.int64), 3)
    shares = rng.integers(1, 1000, (500, len(weights))) * (rng.random((500, len(weights))) < 0.1)
    shares[100:110] = shares[5]
    for first in range(0, 500, 130):
        rows, terms = np.nonzero(shares[first : first + 130])
        ids = np.arange(first, min(500, first + 130))
        ranked_search.search_block(tree, best, ids, rows, terms, shares[first + rows, terms])
    matrix = np.zeros((45, len(weights)), np.int64)
    matrix[queries.query, queries.term] = queries.repeats * weights[queries.term]
    for name, own in zip(tree.names, best.found, strict=True):
        scores = shares @ matrix[name]
        expected = sorted((-int(s), k) for k, s in enumerate(scores) if s > 0)[:3]
        assert own == expected
