"""Prepare a training corpus: each stage reads what the one before it wrote.

STAGES lists (name, function); a function takes (spark, docs, data_dir) and
returns the documents that it keeps, the last one a description of the token
files that it wrote.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from peerframe.llm import decontaminate, jobs, mixture, ngram_join, quality, tokenfiles
from peerframe.llm.storage import new_folder, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return quality.keep_good(docs, table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixture.mix(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files."""
    return tokenfiles.encode_documents(docs, end_id=jobs.END_ID)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written as Parquet and read again."""
    docs = table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(i))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
