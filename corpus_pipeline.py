"""Prepare the documents table for training: identify, deduplicate, decontaminate, encode.

Every stage takes (spark, docs, data_dir) and returns a table that is written and read
again as the next stage's documents.  All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm import decontamination, language_id, line_dedup, segmentation, simhash_dedup
from jobstream.llm.settings import prepare_corpus
from jobstream.session import load, materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    prepare_corpus(spark)
    return language_id.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat, and documents of which nothing else is left."""
    prepare_corpus(spark)
    left = line_dedup.remove_repeated_lines(docs, removed_col="_removed")
    left = left.where((F.size("_removed") == 0) | F.col("text").rlike(r"\S")).drop("_removed")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    prepare_corpus(spark)
    return simhash_dedup.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    prepare_corpus(spark)
    return decontamination.without_benchmark(docs, load(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document, as piece ids."""
    prepare_corpus(spark)
    return segmentation.encode_documents(docs, segmentation.default_model())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the encoded documents."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), spark, "corpus-pipeline")
    return docs
