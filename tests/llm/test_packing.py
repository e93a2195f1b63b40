"""Packing into sequences: an exact round trip, little padding, and cheapest cuts."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillflow.llm import packing


def _padding(size: int, length: int) -> int:
    return 0 if size & (size - 1) == 0 else length - size


def test_windows_cost_least(monkeypatch):
    """Against trying every beginning for every place."""
    monkeypatch.setattr(packing, "INNER_CUT", 3)
    rng = random.Random(1)
    for _ in range(300):
        places = [0, *np.cumsum([rng.randint(1, 9) for _ in range(rng.randint(1, 40))]).tolist()]
        costs = [0, *(rng.choice([0, 2, 5]) for _ in places[1:])]
        best = [0]
        for k in range(1, len(places)):
            reach = [i for i in range(k) if places[i] >= places[k] - 12]
            best.append(costs[k] + min(best[i] + 12 - places[k] + places[i] for i in reach))
        end = places[-1]
        # Of the last window, each power of two that its size is made of may be one window.
        tail = lambda size: min(12 - size, 3 * (size.bit_count() - 1))
        least = min(best[i] + tail(end - p) for i, p in enumerate(places[:-1]) if p >= end - 12)
        ends = packing.chosen_windows(np.array(places), np.array(costs), 12, True)
        assert ends[-1] == end
        assert all(0 < b - a <= 12 for a, b in zip([0, *ends], ends, strict=False))
        cost_at = {p: c for p, c in zip(places[:-1], costs, strict=False)}
        inner = [b for b in ends[:-1] if b in cost_at]
        cheapest = []
        for n in range(len(inner) + 1):  # the last n windows are the tail
            cut = [0, *inner[:n]]
            paid = sum(cost_at[b] + 12 - (b - a) for a, b in zip(cut, cut[1:], strict=False))
            if end - cut[-1] <= 12:
                cheapest.append(paid + tail(end - cut[-1]))
        assert min(cheapest) == least


def test_every_token_is_in_one_piece(spark, monkeypatch):
    rng = random.Random(2)
    words = ["kam", "ola", "pens", "té", "so."]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(300)]
    texts += [None, "", " \n ", "one", "no mark " * 9000, "Stop. " * 5000, texts[0]]
    rows = [(k, t, "s") for k, t in enumerate(texts)] + [(None, "lost id", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = packing.pack_documents(docs).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] * 4 == len(p["token_ids"]) > 0
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert set(by_doc) == {k for k, _, _ in rows}
    total = 0
    for k, text, _ in rows:
        expected = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted(by_doc[k], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["token_ids"] for p in own), "<u4").tolist() == expected
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert {p["doc_tokens"] for p in own} == {len(expected)}
        total += len(expected)
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        sizes = np.cumsum([0, *(p["length"] for p in own)]).tolist()
        assert [p["offset"] for p in own] == sizes[:-1]
        assert sizes[-1] <= packing.LENGTH
        padding += _padding(sizes[-1], packing.LENGTH)
    assert padding < total / 50
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_blocks_do_not_change_the_windows():
    """Windows chosen block by block are those chosen over all tokens at once."""
    rng = np.random.default_rng(3)
    ids = rng.integers(5, 9, 60_000).astype("<u4")
    ends_sentence = np.arange(9) == 8
    ends = np.unique([*rng.integers(1, 60_000, 200), 60_000])

    def sizes(block: int) -> list[int]:
        packer, out = packing._Packer(ends_sentence, 64, 0), []
        for k, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
            packer.add(k, ids[a:b].tobytes())
            if packer.size >= block:
                out += packer.packed(False).to_pylist()
        out += packer.packed(True).to_pylist()
        assert b"".join(p["token_ids"] for p in out) == ids.tobytes()
        return np.bincount([p["sequence_id"] for p in out], [p["length"] for p in out]).tolist()

    assert sizes(20_000) == sizes(60_000)


def test_checksums_of_the_packed_table(spark, tmp_path):
    spark.createDataFrame([(1, "a b."), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = packing.packed_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32"]
    only = found.where("doc_id = 2").first()
    assert (only["length"], only["doc_tokens"], only["ids_crc32"]) == (1, 1, zlib.crc32(b"\2\0\0\0"))
