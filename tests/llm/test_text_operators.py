"""Operators on text against plain brute-force versions, on rows made up here."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tillflow.llm import (
    bpe,
    decontamination,
    language,
    personal_data,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
)
from tillflow.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, n_words string, score string"


def _texts() -> list:
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "kmpst" for b in ("a", "en", "ol", "é")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, long = prose(40), prose(4000)
    near = shared + " end"
    odd = [None, "", "  \n\t ", "A", "x" * 30000, "one two", "Σ ΑΣ İ ß 😀 \x1c <|endoftext|> it's 12"]
    return [shared, shared, near, prose(20) + "\n" + shared, long, long + " " + shared, *odd, *(prose(60) for _ in range(12))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The other columns have names that operators also use.
    return spark.createDataFrame([(k, t, "n", "s") for k, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_repeated_passages(docs, texts, none, monkeypatch):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_PASSAGES", 100)
    words = {k: (t or "").encode().split() for k, t in texts.items()}
    first = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][i : i + 13]), k)
    for row in substring_dedup.remove_repeated_passages(docs).collect():
        own = words[row["doc_id"]]
        starts = [i for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < row["doc_id"]]
        gone = {j for i in starts for j in range(i, i + 13)}
        kept = b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (len(own), len(gone), kept)
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_few_windows_cover_a_long_passage():
    places, rows = np.r_[5:45, 60:61, 70:83], np.r_[[0] * 41, [1] * 13]
    taken = substring_dedup.spaced(places, rows, 13)
    assert taken.tolist() == [5, 18, 31, 44, 60, 70, 82]
    words = [substring_dedup.covered_words(x, 13, 100).tolist() for x in (places, taken)]
    assert words[0] == words[1]
    assert len(substring_dedup.spaced(places[:0], rows[:0], 13)) == 0


def test_long_words_of_two_letters_differ(spark):
    # Sums of letters times powers of a number are equal for these two words.
    parity = [bin(k).count("1") % 2 for k in range(4096)]
    one, other = ("".join(letters[p] for p in parity) for letters in ("ab", "ba"))
    begin = " ".join(f"w{k}" for k in range(12))
    rows = spark.createDataFrame([(0, f"{begin} {one}"), (1, f"{begin} {other}"), (2, f"{begin} {other}")], "doc_id long, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in substring_dedup.remove_repeated_passages(rows).collect()}
    assert removed == {0: 0, 1: 0, 2: 13}


def test_simhash_groups(docs, texts, none):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    bits = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r["fingerprint_bits"] % 2**64, r["component_id"]) for k, r in found.items()} == {
        k: (bits[k], group[k]) for k in texts
    }
    assert simhash.near_duplicates(none).count() == 0
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_anchors_meet_for_every_close_pair():
    rng = np.random.default_rng(3)
    values = rng.integers(-(2**63), 2**63 - 1, 50)
    for value in values:
        flips = rng.choice(63, 2, replace=False)
        other = value ^ (np.int64(1) << flips[0]) ^ (np.int64(1) << flips[1])
        home = set(simhash.anchors(np.array([value]), 0)[1].tolist())
        assert len(home) == 1 and home <= set(simhash.anchors(np.array([other]), 2)[1].tolist())


def test_evaluation_passages(spark, docs, texts, none, monkeypatch):
    source = texts[0].split()
    items = [(1, " ".join(source[5:20])), (2, "ONE two"), (3, None), (4, "..."), (None, texts[4])]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_contamination(docs, items).collect()}
    assert found[0]["hit_words"] == list(range(5, 20)) and found[0]["item_ids"] == ["1"]
    assert found[5 + 6]["item_ids"] == ["2"] and found[4]["item_ids"] == []
    assert found[4]["hit_words"] == list(range(4000))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1)
    again = {r["doc_id"]: r for r in decontamination.find_contamination(docs, items).collect()}
    assert {k: tuple(r) for k, r in found.items()} == {k: tuple(r) for k, r in again.items()}
    clashing = docs.withColumnsRenamed({"n_words": "earlier_hit_words", "score": "_hit_words"})
    assert decontamination.find_contamination(clashing, items).where("size(hit_words) > 0").count() == sum(bool(r["hit_words"]) for r in found.values())
    clean = decontamination.remove_contamination(docs, items)
    rows = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert clean.columns == docs.columns and rows[6] is None and rows[4] == "" and rows[13] == texts[13]
    assert rows[0].split() == source[:5] + source[20:]
    assert decontamination.remove_contamination(none, items).count() == 0


def test_byte_pairs_as_the_library(docs, texts, none, library):
    for row in bpe.encode_and_decode(docs).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(none).count() == 0


def test_token_files_round_trip(spark, docs, texts, none, library, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    token_files.write_token_files(docs, f"{scratch}/ids")
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect())
    start = 0
    for row, (k, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row["id"], row["start"], np.frombuffer(row["token_ids"], "<u4").tolist()) == (k, start, ids)
        start += len(ids)
    block = next(b.asDict() for b in spark.read.parquet(f"{scratch}/ids").collect() if 4 in b["doc_ids"])
    assert token_files.decode_document(block, 4).tobytes() == bytes(rows[4]["token_ids"])
    token_files.write_token_files(none, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_no_frequent_pair_is_left_in_a_block():
    rng = np.random.default_rng(3)
    passage, words = np.arange(100, 1100), rng.zipf(1.3, 200_000) % 5000
    ids = np.concatenate([np.tile(passage, 100), words, np.full(5000, 7)]).astype(np.uint32)
    last = np.zeros(len(ids), bool)
    last[999:100_000:1000] = last[100_000::500] = last[-1] = True
    rules, symbols, ends = token_files.compress(ids, last)
    inside = zip(symbols[:-1][~ends[:-1]].tolist(), symbols[1:][~ends[:-1]].tolist(), strict=True)
    assert max(Counter(inside).values()) < token_files.LEAST_PAIRS
    assert ends[:100].all() and ends.sum() == last.sum()
    assert (token_files.decompress(rules, token_files.rule_lengths(rules), symbols) == ids).all()


def test_token_counts_are_greedy(docs, texts):
    tokens = set(token_counts.vocabulary_tokens(tokenizer_file(token_counts.VOCABULARY)))
    longest = max(map(len, tokens))

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            word = word[next(n for n in range(min(longest, len(word)), 0, -1) if word[:n] in tokens) :]
            count += 1
        return count

    for row in token_counts.count_tokens(docs).collect():
        words = (texts[row["doc_id"]] or "").encode().split()
        assert (row["n_words"], row["n_tokens"]) == (len(words), sum(greedy(b" " + w) for w in words))
    small = token_counts.MatchAutomaton([b"a", b"ab", b"abcd", b"c", b"bb"])
    assert [small.count(w) for w in (b"abc", b"abcd", b"abbb", b"abx", b"")] == [2, 1, 2, 1, 0]


def test_personal_data(docs, spark):
    # Numbers and addresses made up for this test.
    text = "write to x.y@ex-a.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +44 20 7946 0958, iban DE89 3704 0044 0532 0130 00, ssn 123-45-6789"
    assert [text[a:b] for _, a, b, _ in personal_data.find_spans(text)] == [
        "x.y@ex-a.org",
        "10.0.0.255",
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
        "DE89 3704 0044 0532 0130 00",
        "123-45-6789",
    ]
    assert personal_data.find_spans("part 123-45-6789") == []
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "masked long, text string")
    masked = {r["masked"]: r["text"] for r in personal_data.mask_personal_data(rows).collect()}
    assert masked[1].startswith("write to <email>, ip <ip> or 10.0.0.256, card <card>") and masked[2] is None
    assert masked[3] == ""


def test_language_held_out_accuracy(spark, data_dir, docs, none):
    root = f"{data_dir}/sf0.01"
    found = language.language_of_documents(spark, root)
    langs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = found.join(langs, "doc_id").where("held_out").selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert right > 0.97
    model = language.fit_centroids(langs.selectExpr("doc_id", "lang text", "lang"))
    rows = {r["doc_id"]: r for r in language.identify_language(docs, model).collect()}
    assert all(rows[k]["lang_pred"] == "und" and rows[k]["rejected"] and rows[k]["score"] == 0 for k in (6, 7, 8))
    unlearned = language.fit_centroids(none, language="n_words")
    assert {r["lang_pred"] for r in language.identify_language(docs, unlearned).collect()} == {"und"}


def test_every_language_is_learned_from_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 5)
    sizes = []
    clustered = language._clustered
    monkeypatch.setattr(language, "_clustered", lambda own: sizes.append(len(own)) or clustered(own))
    copies = [(f"only text of language {k}", f"l{k}") for k in range(12) for _ in range(200)]
    rows = spark.createDataFrame(copies + [(f"text number {k}", "many") for k in range(300)], "text string, lang string")
    assert set(language.fit_centroids(rows).languages) == {"many", *(f"l{k}" for k in range(12))}
    assert sorted(sizes) == [1] * 12 + [5]


def test_short_texts_of_unlearned_scripts_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.fit_centroids(docs)
    clean = [r["text"][:60] for r in docs.where("length(text) > 60").limit(500).collect()]
    rng = random.Random(2)
    # Made up for the test: random characters, not sentences.
    foreign = ["".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(60)) for _ in range(100)]
    share = lambda texts: model.predict(pa.array([x.encode() for x in texts], pa.large_binary()))[2].mean()
    assert share(foreign) > 0.95 and share(clean) < 0.01


def test_quality_separates_labelled_documents(spark, data_dir, docs, none):
    root = f"{data_dir}/sf0.01"
    scored = quality.quality_of_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert scored.selectExpr("avg(int(keep = (quality = 1)))").first()[0] > 0.97
    model = quality.fit_text_classifier(none, label="doc_id")
    assert quality.score_quality(none, model, host="n_words", path=["score"]).count() == 0
    assert quality.score_quality(docs, model, host="n_words", path=["score"]).count() == docs.count()


def test_copies_count_once_in_the_quality_sample(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_ROWS", 50)
    rows = []
    inputs = quality.TextClassifier.inputs
    monkeypatch.setattr(quality.TextClassifier, "inputs", lambda self, x: rows.append(len(x)) or inputs(self, x))
    for k in range(5):
        texts = [(f"copied text {k}", 1)] * 2000 + [(f"text {k} number {n}", n % 2) for n in range(500)]
        quality.fit_text_classifier(spark.createDataFrame(texts, "text string, quality int"))
    assert len(rows) == 5 and all(20 < n < 90 for n in rows)


def test_digest_columns(spark, data_dir):
    row = substring_dedup.documents_without_repeats(spark, f"{data_dir}/sf0.001").orderBy("doc_id").first()
    text = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").first()["text"]
    assert row["kept_sha256"] == hashlib.sha256(b" ".join(text.encode().split())).hexdigest()
