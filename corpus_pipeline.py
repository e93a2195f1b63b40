"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last one adds their tokens.  ``run`` writes
every stage's result to the shared work folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm.bpe import encode_and_decode
from tillflow.llm.decontamination import remove_contamination
from tillflow.llm.language import fit_centroids, keep_known_languages
from tillflow.llm.personal_data import mask_personal_data
from tillflow.llm.simhash import keep_one_of_each_group
from tillflow.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with."""
    return keep_known_languages(docs, fit_centroids(docs))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the evaluation sets from the texts."""
    return remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and the text decoded from them."""
    return encode_and_decode(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_copy),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
