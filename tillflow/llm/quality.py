"""Quality of documents from their text and from the sites they come from.

A classifier gives each document a probability of being good by its text alone.
Sites (hosts) and their sections (paths) then get posteriors by hierarchical
empirical Bayes: the evidence of a site's documents is shrunk toward the global
rate, and that of a section toward its site, the more the fewer documents there
are.  How strongly is estimated from how much sites differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.batches import append_columns, buffer_and_offsets, quoted, saved
from tillflow.llm.words import split_words

#: Most labelled documents that the classifier is fitted on.
SAMPLE_ROWS = 20_000
GOOD_FROM = 0.5
#: Least and most documents that a prior may count for.
PRIOR_DOCUMENTS = (1.0, 1000.0)

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "bars", "repeated_next", "distinct", "others")
_CLASSES = np.full(256, 5, np.uint8)
for _k, _bytes in enumerate((range(0x41, 0x5B), range(0x30, 0x3A), b"#$%&*<=>@^_~!\\{}[]", b"|", [*range(0x61, 0x7B), *b" \n.,"])):
    _CLASSES[list(_bytes)] = _k


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of its letters and words."""
    data, offsets = buffer_and_offsets(texts)
    words = split_words(texts)
    n_bytes, n_words = np.diff(offsets), words.counts()
    rows = np.repeat(np.arange(len(texts)), n_bytes)
    classes = np.bincount(rows * 6 + _CLASSES[data], minlength=len(texts) * 6).reshape(-1, 6)
    shares = classes / np.maximum(n_bytes, 1)[:, None]
    hashes = words.hashes()
    same = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    repeated = np.bincount(words.rows[1:][same], minlength=len(texts))
    order = np.lexsort((hashes, words.rows))
    new = np.r_[True, (np.diff(words.rows[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])][: len(order)]
    distinct = np.bincount(words.rows[order][new], minlength=len(texts))
    length = np.bincount(words.rows, words.ends - words.starts, len(texts)) / np.maximum(n_words, 1)
    per_word = np.maximum(n_words, 1)
    columns = [np.log1p(n_words), np.minimum(length, 100), *shares[:, :4].T, repeated / per_word, distinct / per_word, shares[:, 5]]
    return np.stack(columns, 1)


@dataclass
class TextClassifier:
    """Logistic regression over the features and their squares."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        scaled = np.clip((features - self.mean) / self.spread, -10, 10)
        return np.hstack([np.ones((len(scaled), 1)), scaled, scaled**2])

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


def fit_text_classifier(
    labelled: DataFrame, *, text: str = "text", label: str = "quality", text_hash: str | None = None
) -> TextClassifier:
    """Fit on at most about ``SAMPLE_ROWS`` distinct texts with a label of 0 or 1.

    The sample is taken by a hash of the text, and copies with the same label
    count once.  ``text_hash`` names a column that holds the hash; made before a
    join, it spares the join the texts outside the sample.  Without rows every
    text gets a probability of one half.
    """
    rows = labelled.where(quoted(text).isNotNull() & quoted(label).isin(0, 1))
    hashed = quoted(text_hash) if text_hash else F.xxhash64(quoted(text))
    rows = rows.select(quoted(text).alias("text"), quoted(label).cast("int").alias("label"), hashed.alias("hash"))
    distinct = rows.select(F.approx_count_distinct(F.xxhash64("hash", "label"), 0.01)).first()[0]
    share = min(1.0, SAMPLE_ROWS / max(1, distinct))
    place = F.pmod("hash", F.lit(1 << 30)) / float(1 << 30)
    sample = append_columns(
        rows.where(place < share).dropDuplicates(["hash", "label"]),
        "text",
        "features array<double>",
        lambda x: [list(text_features(x))],
        keep=["label"],
    ).collect()
    sample.sort()  # the same order in every run
    features = np.array([r["features"] for r in sample]).reshape(-1, len(FEATURES))
    labels = np.array([r["label"] for r in sample], float)
    width = len(FEATURES)
    if not len(features):
        return TextClassifier(np.zeros(width), np.ones(width), np.zeros(2 * width + 1))
    model = TextClassifier(features.mean(0), features.std(0) + 1e-6, np.zeros(2 * width + 1))
    inputs = model.inputs(features)
    for _ in range(30):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))
        slope = inputs.T @ (labels - p) - model.weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.eye(len(model.weights))
        model.weights = model.weights + np.linalg.solve(curve, slope)
    return model


def _shrunk(groups: DataFrame, parent: Column) -> Column:
    """Posterior mean of each group: its evidence with the parent's rate as prior.

    The prior counts for as many documents as fits the differences between the
    groups' rates (method of moments).
    """
    rate = F.col("good") / F.col("n")
    spread = groups.select(
        F.sum("n").alias("n"),
        F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(rate - parent, 2)).alias("between"),
        F.sum(F.col("n") * parent * (1 - parent)).alias("within"),
    ).first()
    low, high = PRIOR_DOCUMENTS
    strength = high
    if spread["n"]:
        within = spread["within"] / spread["n"]
        between = (spread["between"] - within * spread["groups"]) / spread["n"]
        strength = min(high, max(low, within / between - 1)) if between > 0 else high
    return (F.col("good") + strength * parent) / (F.col("n") + strength)


def _logit(p: Column) -> Column:
    held = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(held / (1 - held))


def score_quality(
    docs: DataFrame,
    model: TextClassifier,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    path: Sequence[str] = ("lang",),
) -> DataFrame:
    """Score each document by its text and the posteriors of its host and path.

    Returns ``doc_id``, ``text_score``, ``host_score``, ``path_score``,
    ``quality_score`` (all 0 to 1) and ``keep``.  ``path`` names the columns that
    divide a host into sections.  Null hosts and paths are groups of their own;
    null and empty texts are scored like any other text; an empty table gives no
    rows.  Only sums per group are shuffled, never the documents of one.
    """
    levels = ["host", *(f"path_{k}" for k in range(len(path)))]
    named = docs.select(
        quoted(doc_id).alias("id"), quoted(text).alias("text"), *(quoted(c).alias(n) for c, n in zip((host, *path), levels, strict=True))
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = append_columns(named, "text", "text_score double", lambda x: [shared.value.probability(text_features(x))], ["id", *levels])
    scored = saved(scored)
    paths = scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("text_score").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.select(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(0.5 if total is None else total)
    hosts = hosts.select(F.col("host").alias("of_host"), _shrunk(hosts, overall).alias("host_score"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).drop("of_host")
    paths = paths.select(*(F.col(c).alias(f"of_{c}") for c in levels), "host_score", _shrunk(paths, F.col("host_score")).alias("path_score"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in levels]
    evidence = _logit(F.col("text_score")) + _logit(F.col("path_score")) - _logit(overall)
    quality = 1 / (1 + F.exp(-evidence))
    return scored.join(paths, same).select(
        F.col("id").alias(doc_id), "text_score", "host_score", "path_score", quality.alias("quality_score"), (quality >= GOOD_FROM).alias("keep")
    )


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: scores of its text, host and path, and whether to keep it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(labels, "doc_id")
    return score_quality(docs, fit_text_classifier(labelled, text_hash="text_hash"))
