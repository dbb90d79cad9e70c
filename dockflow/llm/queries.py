"""The corpus operators over a folder of tables, each on its whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (benchmarks, credentials, curve_shards, digests, language, licenses, ngram_join, packing,
                          ratings, setsketch, training_order)

VOCABULARY = "word_bpe_49k.json"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 90 % or more."""
    return ngram_join.near_duplicates(_documents(spark, sf_dir), width=3, percent=90)


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language; profiles come from the three quarters of documents not held out."""
    docs = _documents(spark, sf_dir)
    kept_back = language.held_out(F.col("doc_id"))
    profiles = language.learn_profiles(docs.where(~kept_back))
    return language.identify(docs, profiles).select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")


def hilbert_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight equally long shards of documents that lie near each other in source, language and size."""
    return curve_shards.place(_documents(spark, sf_dir), ["source", "lang", "n_chars"], shards=8)


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade and chance of the top grade for every document."""
    return ratings.grade_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document shares with the benchmark's items, in runs of ten words."""
    return benchmarks.contamination(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that each document names or quotes a notice of."""
    return licenses.scan(_documents(spark, sf_dir))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of credentials and random-looking strings in each document."""
    return credentials.scan(_documents(spark, sf_dir))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's digest, and how near it stays to an edited copy and to the next document."""
    return digests.compare_edited(_documents(spark, sf_dir))


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4096 tokens."""
    return packing.packed_documents(_documents(spark, sf_dir), vocabulary_path())


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed-length token records in a keyed random order, with their place in the shard files."""
    return training_order.ordered_records(_documents(spark, sf_dir), vocabulary_path())


def setsketch_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 2-word shingles agree to 80 % or more, and the one of each group to keep."""
    return setsketch.near_duplicates(_documents(spark, sf_dir), width=2, percent=80)
