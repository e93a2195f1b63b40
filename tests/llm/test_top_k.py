"""Top-k search against sorting all scores, with ties and odd vectors made up here."""

import math

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import top_k


def test_same_as_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(1)
    vectors = {k: (rng.integers(-4, 5, 20) / 8).tolist() for k in range(200)}
    vectors[7] = vectors[8] = vectors[50]
    odd = {300: None, 350: [1.0, None], 400: [math.nan] * 20, 450: [math.inf] * 20}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, embedding array<double>")
    found = sorted(map(tuple, top_k.top_matches(rows, F.col("vec_id") % 50 == 0).collect()))
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, v in vectors.items()}
    expected = []
    for q in range(0, 200, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        expected += [(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)]
    assert found == expected
    assert top_k.top_matches(rows.where("vec_id = 50"), F.lit(True)).count() == 0
    assert top_k.top_matches(rows.limit(0), F.lit(True)).count() == 0


def test_scores_beside_a_very_large_vector(spark):
    # One vector's product with itself passes 64 bits; no score asked for does.
    vectors = {0: [1e8, 1.0], 1: [1.0, 1.0], 2: [-1e8, 0.5], 50: [0.25, 2.0]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = sorted(map(tuple, top_k.top_matches(rows, F.col("vec_id") == 50).collect()))
    whole = {k: [int(256 * x) for x in v] for k, v in vectors.items()}
    scores = sorted(((sum(a * b for a, b in zip(whole[50], v)), k) for k, v in whole.items() if k != 50), reverse=True)
    assert found == [(50, rank + 1, k, score) for rank, (score, k) in enumerate(scores)]
