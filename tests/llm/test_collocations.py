"""Phrases against counting every phrase of small texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tillflow.llm import collocations


def brute_force(rows: list, longest: int, least: int, best: int) -> list[tuple]:
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words["und" if lang is None else lang] += len(found)
            for size in range(1, longest + 1):
                own.update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, own in counts.items():
        n, scored = words[lang], []
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p, a in frequent.items():
            if (p, a) in inside:
                continue
            cuts = [(1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["of", "the", "The", "ÉTÉ", "été", "new", "york", "times", "\x1c", "x-1", "a'b"]
    gaps = [" ", "  ", "\t", " ", " ", ", ", ".", "\n", "\x0b"]
    prose = lambda n: "".join(w + rng.choice(gaps) for w in rng.choices(words, range(11, 0, -1), k=n))
    rows = [(rng.choice(["en", "de", None, "und", ""]), prose(rng.randint(0, 60))) for _ in range(150)]
    rows += [("en", "in the new york times today. " * 30), ("en", "one two three four five six seven " * 12)]
    rows += [("en", "la la la la la la la " * 9), ("fr", None), ("fr", ""), ("fr", "word"), ("en", "z" * 20000), rows[0]]
    return rows


@pytest.mark.parametrize("range_bytes", [32 << 20, 1000])
def test_same_as_counting_every_phrase(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    rows = texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(3)
    found = collocations.collocations(docs, least=9, best=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 5, 9, 40)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text = '' or text is null")).count() == 0


@pytest.mark.parametrize("held_bytes", [32 << 20, 2000, 1])
def test_a_task_adds_up_equal_edges(monkeypatch, held_bytes):
    """Long input is read in slices; what they have in common is one row of the task."""
    monkeypatch.setattr(collocations, "SLICE_BYTES", 500)
    monkeypatch.setattr(collocations, "HELD_BYTES", held_bytes)
    texts = pa.array([b"in the new york times today " * 10] * 5)
    batch = pa.record_batch([pa.array(["en", "en", "de", "en", "de"]), texts], ["lang", "text"])
    all_frequent = np.full(1 << 13, 255, np.uint8)
    made = pa.Table.from_batches(collocations._edges_of_task(iter([batch] * 20), all_frequent, all_frequent, 5)).to_pylist()
    counts = Counter()
    for edge in made:
        counts[edge["lang"], edge["phrase"]] += edge["n"]
    assert counts["en", b"new york times today in"] == 9 * 60
    assert counts["de", b"today"] == 40
    assert sum(counts.values()) == 60 * 100
    assert len(made) == len(counts) or held_bytes == 1


def test_scores_beyond_64_bits(spark):
    a, n, left, right = 4 * 10**14, 9 * 10**17, 10**15 + 7, 10**15 + 9
    counts = [("en", "", 0, n), ("en", "p", 1, left), ("en", "q", 1, right), ("en", "p q", 2, a)]
    table = spark.createDataFrame(counts, "lang string, phrase string, size int, n long")
    found = collocations.scored_phrases(table, 10).first()
    assert found["score"] == 1000 * a * n // (left * right)
