"""Runnable jobs of the corpus operators: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerframe.llm import (
    bpe_transducer,
    chat,
    decontaminate,
    maintext,
    mixture,
    ngram_join,
    personal,
    quality,
    separators,
    tokenfiles,
    webarchive,
)
from peerframe.llm.storage import new_folder, table
from peerframe.llm.tokenizing import tokenizer_file

MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
END_ID = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mixture.mix_sizes(table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files; where each one's ids lie in them, and their checksum."""
    return tokenfiles.encode_documents(table(spark, data_dir, "documents"), end_id=END_ID)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    judged = quality.judge(docs, quality.train(docs, table(spark, data_dir, "labels")))
    return judged.select("doc_id", *quality.STATISTICS, "base_failed", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, edited copies included."""
    return decontaminate.find_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and count each one's tokens by its separators."""
    path = new_folder(spark, "flat-tokens")
    separators.write_flat(table(spark, data_dir, "documents"), path, tokenizer_file())
    return separators.count_tokens(spark, path)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as training dialogues, once from each speaker's point of view."""
    return chat.rotate(table(spark, data_dir, "conversations"))


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    return webarchive.archive_pages(table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal.find_personal_data(table(spark, data_dir, "documents"))


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return maintext.extract(table(spark, data_dir, "pages"))


def byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again, with hashes of both."""
    ranks = bpe_transducer.rank_file()
    tokens = bpe_transducer.encode(table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    return bpe_transducer.decode(tokens, ranks).select("doc_id", "n_tokens", "ids_sha256", decoded)
