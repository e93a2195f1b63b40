"""Language of documents by the nearest of several centroids per language.

A text becomes a vector of letter-trigram frequencies, weighted by how few
training texts have the trigram, and of length one.  Each learned language has
a few centroids found by clustering, so that different kinds of text in one
language need not share an average.  The nearest centroid by cosine gives the
language; a text too far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import append_columns, buffer_and_offsets, filled_bytes, quoted

UNDETERMINED = "und"
#: Texts used for each language; the sample is bounded by this times the languages.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS, CLUSTER_ROUNDS = 3, 10
#: A text is rejected below this share of the least usual cosine in training.
REJECT_BELOW = 0.5
#: Least trigrams of each range with a limit of its own: shorter texts lie farther from every centroid.
GRAM_RANGES = np.array([1, 12, 25, 50, 100, 200])

_GRAM, _SLOTS_LOG = 3, 12
_SLOTS = 1 << _SLOTS_LOG
_VECTOR_ROWS = 256

# Letters in lower case; bytes of other scripts as they are; all else one space.
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _letter in range(26):
    _LETTERS[[0x41 + _letter, 0x61 + _letter]] = 0x61 + _letter


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Trigrams of each text by hash slot: one row per text."""
    data, offsets = buffer_and_offsets(texts)
    if len(data) < _GRAM:
        return np.zeros((len(texts), _SLOTS), np.float32)
    letters = _LETTERS[data].astype(np.uint32)
    grams = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS_LOG)
    used = (letters[1:-1] != 0x20) | (letters[:-2] != 0x20)
    for k in range(1, _GRAM):  # not from one text into the next
        ends = offsets[1:] - k
        used[ends[(ends >= 0) & (ends < len(used))]] = False
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(slots)]
    cells = rows[used] * _SLOTS + slots[used]
    return np.bincount(cells, minlength=len(texts) * _SLOTS).reshape(-1, _SLOTS).astype(np.float32)


def has_letter(text: bytes) -> bool:
    """Whether a text has a letter of any script."""
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _gram_range(grams: np.ndarray) -> np.ndarray:
    return np.maximum(np.searchsorted(GRAM_RANGES, grams, "right") - 1, 0)


@dataclass
class CentroidModel:
    """Centroids with the language of each and the least cosine it accepts in each of ``GRAM_RANGES``."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is rejected, for each text."""
        names, scores, far = [], [], []
        for row in range(0, len(texts), _VECTOR_ROWS):
            part = texts.slice(row, _VECTOR_ROWS)
            counts = gram_counts(part)
            cosines = self.vectors(counts) @ self.centroids.T if self.languages else np.zeros((len(part), 1))
            best = cosines.argmax(1)
            score = np.clip(cosines.max(1), 0, 1)
            known = [bool(self.languages) and has_letter(x.as_py()) for x in part]
            names += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
            scores.append(np.where(known, score, 0.0))
            grams = counts.sum(1)
            limits = self.limits[best, _gram_range(grams)] if self.languages else 1.0
            far.append(~np.array(known, bool) | (score < limits) & (grams > 0))
        return names, np.concatenate([np.empty(0), *scores]), np.concatenate([np.empty(0, bool), *far])


def _clustered(vectors: np.ndarray) -> np.ndarray:
    """Centroids of unit vectors by cosine, started from texts far from each other."""
    centroids = _unit(vectors.mean(0, keepdims=True))
    while len(centroids) < min(CENTROIDS, len(vectors)):
        farthest = (vectors @ centroids.T).max(1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(CLUSTER_ROUNDS):
        nearest = (vectors @ centroids.T).argmax(1)
        centroids = _unit(np.vstack([vectors[nearest == k].mean(0) if (nearest == k).any() else c for k, c in enumerate(centroids)]))
    return centroids


def _least_cosines(model: CentroidModel, centroids: np.ndarray, whole: np.ndarray, starts: list[bytes]) -> list[float]:
    """The least usual cosine of one language's texts in each of ``GRAM_RANGES``.

    Below the last range it comes from texts cut to the fewest trigrams of the
    range; a range that no text reaches takes it from the one before.
    """
    least = [0.0]
    for grams in GRAM_RANGES[:-1].tolist():
        cut = gram_counts(pa.array([x[: grams + _GRAM - 1] for x in starts], pa.large_binary()))
        cut = cut[cut.sum(1) > 0.8 * grams]
        least.append(np.quantile((model.vectors(cut) @ centroids.T).max(1), 0.01) if len(cut) else least[-1])
    return [*least[1:], np.quantile((whole @ centroids.T).max(1), 0.01)]


def fit_centroids(docs: DataFrame, *, text: str = "text", language: str = "lang", order: Column | None = None) -> CentroidModel:
    """Learn from at most ``SAMPLE_PER_LANGUAGE`` texts of each language.

    Rows with a null text or language are left out, and copies of a text (or
    rows with the same ``order``) count once.  The sample has the smallest hashes
    of each language, so equal tables give equal models and every language is
    learned.  Without any rows the model knows no language.
    """
    place = F.shiftrightunsigned(F.xxhash64(order if order is not None else quoted(text)), 1)
    rows = docs.select(quoted(text).cast("binary").alias("text"), quoted(language).alias("language"), place.alias("place"))
    rows = rows.where(F.col("text").isNotNull() & F.col("language").isNotNull())

    def up_to(limits: dict) -> DataFrame:
        return rows.where(F.col("place") <= F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))[F.col("language")])

    sizes = dict(rows.groupBy("language").agg(F.approx_count_distinct("place")).collect())
    if not sizes:
        return CentroidModel(np.ones(_SLOTS), np.empty((0, _SLOTS)), [], np.empty((0, len(GRAM_RANGES))))
    # Twice the share that is needed, as the sizes are estimates; then the exact bound.
    near = up_to({k: (1 << 63) - 1 if n <= 2 * SAMPLE_PER_LANGUAGE else (1 << 64) * SAMPLE_PER_LANGUAGE // n for k, n in sizes.items()})
    smallest = F.slice(F.array_sort(F.collect_set("place")), 1, SAMPLE_PER_LANGUAGE)
    chosen = up_to(dict(near.groupBy("language").agg(F.array_max(smallest)).collect())).dropDuplicates(["language", "place"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = filled_bytes(batch.column("text"))
            for row in range(0, len(texts), _VECTOR_ROWS):
                counted = np.minimum(gram_counts(texts.slice(row, _VECTOR_ROWS)), 65535).astype("<u2")
                names = batch.column("language").slice(row, _VECTOR_ROWS)
                starts = [x.as_py()[: GRAM_RANGES[-1]] for x in texts.slice(row, _VECTOR_ROWS)]
                arrays = [names, pa.array([x.tobytes() for x in counted], pa.binary()), pa.array(starts, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["language", "counts", "start"])

    sample = sorted(chosen.select("text", "language").mapInArrow(vectors, "language string, counts binary, start binary").collect())  # the same order in every run
    counted = np.array([np.frombuffer(r["counts"], "<u2") for r in sample], np.float32).reshape(-1, _SLOTS)
    names = np.array([r["language"] for r in sample])
    weights = np.log((1 + len(counted)) / (1 + (counted > 0).sum(0))) + 0.1
    model = CentroidModel(weights, np.empty((0, _SLOTS)), [], np.empty((0, len(GRAM_RANGES))))
    unit = model.vectors(counted)
    centroids, limits = [], []
    for name in sorted(set(names)):
        own = unit[names == name]
        found = _clustered(own)
        least = _least_cosines(model, found, own, [bytes(r["start"]) for r in sample if r["language"] == name])
        centroids.append(found)
        model.languages += [str(name)] * len(found)
        limits += [np.array(least) * REJECT_BELOW] * len(found)
    model.centroids, model.limits = np.vstack(centroids), np.array(limits)
    return model


def identify_language(
    docs: DataFrame, model: CentroidModel, *, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to each document.

    ``lang_pred`` is a learned language, or ``UNDETERMINED`` with score 0 for a
    text that is null or has no letter.  ``rejected`` marks those, and texts that
    lie farther from every centroid than texts of their length usually do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return append_columns(docs, text, "lang_pred string, score double, rejected boolean", lambda x: list(shared.value.predict(x)), keep)


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all ids, never used in training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def language_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: predicted language, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_centroids(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def keep_known_languages(docs: DataFrame, model: CentroidModel, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not rejected; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    hidden = "rejected"
    while hidden in docs.columns:
        hidden += "_"
    judged = append_columns(docs, text, f"{hidden} boolean", lambda x: [shared.value.predict(x)[2]])
    return judged.where(~F.col(hidden)).select(*map(quoted, docs.columns))
