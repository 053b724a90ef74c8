"""Quality rules: fixed limits on document statistics, then boosted trees over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.llm import boosting
from peerframe.llm.textscan import Chunk, byte_codes, byte_table, chunks, mix, windows

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features, with 1 where more can only raise the score and -1 where it can only lower it.
FEATURES = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "upper_case_share": 0,
    "exclamations_per_word": -1,
    "digit_share": 0,
    "lines_per_word": 0,
}

_VERDICT = pa.struct([(name, pa.int64()) for name in STATISTICS] + [("score", pa.float64())])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Positions of the keys that occur more than once, first occurrences included."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return order[np.append(same, False) | np.append(False, same)]


def statistics(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The counts of STATISTICS and the model's FEATURES, a row for each text."""
    data, n = chunk.data, len(chunk)
    running = chunk.running(byte_codes())
    n_words = chunk.n_words
    word_chars = chunk.count(chunk.inside & ((data & 0xC0) != 0x80))
    n_symbols = chunk.count(byte_table(b"#*$%&|<>")[data])

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([chunk.at[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, chunk.at[1:]]))
    n_lines = chunk.count(data == 10) + 1
    owner = np.repeat(np.arange(n), n_lines)
    worded = np.searchsorted(chunk.starts, ends) > np.searchsorted(chunk.starts, starts)
    owner = owner[worded]
    lines = chunk.spans(running, starts[worded], ends[worded]) ^ mix(owner.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    n_dup_lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)

    owner = chunk.text_of(chunk.words_at)
    triples = windows(chunk.spans(running, chunk.starts, chunk.ends), 3)
    begin = np.flatnonzero(owner[: len(triples)] == owner[2:]) if len(triples) else np.zeros(0, np.int64)
    twice = begin[repeated(triples[begin] ^ mix(owner[begin].astype(np.uint64)))]
    covered = np.zeros(len(owner), bool)
    for i in range(3):
        covered[twice + i] = True
    n_repeat_words = np.bincount(owner[covered], minlength=n)

    per_word = 1 / np.maximum(n_words, 1)
    per_char = 1 / np.maximum(word_chars, 1)
    features = np.stack(
        [
            np.log1p(n_words),
            word_chars * per_word,
            n_symbols * per_word,
            n_dup_lines / n_lines,
            n_repeat_words * per_word,
            chunk.count((data >= 65) & (data <= 90)) * per_char,
            chunk.count(data == 33) * per_word,
            chunk.count((data >= 48) & (data <= 57)) * per_char,
            n_lines * per_word,
        ],
        axis=1,
    )
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words], axis=1), features


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> boosting.Trees:
    """Fit the trees on at most `sample_rows` labelled documents.

    The sample holds the labels whose document ids come first in hash order,
    so reruns take the same ones. Labels without a document, and null labels,
    are left out.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("__quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        found = [statistics(c)[1] for c in chunks(texts)]
        return pa.array(list(np.concatenate(found)) if found else [], pa.list_(pa.float64()))

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", features("text").alias("x"), F.col("__quality").alias("y"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return boosting.fit(x, rows["y"].to_numpy(np.float64), list(FEATURES.values()))


def judge(docs: DataFrame, trees: boosting.Trees, least_score: float = 0.0, prefix: str = "") -> DataFrame:
    """Add the statistics, base_failed and kept to every document.

    A document fails the base rules with under 50 words, or when over half of
    its words stand in three-word runs found twice or more. Of the others,
    those whose log odds reach `least_score` are kept. A null text has no
    words. `prefix` goes before the new columns' names.
    """

    @F.arrow_udf("struct<" + ",".join(f"{x}:bigint" for x in STATISTICS) + ",score:double>")
    def verdict(texts: pa.Array) -> pa.Array:
        counts, scores = [np.zeros((0, len(STATISTICS)), np.int64)], [np.zeros(0)]
        for chunk in chunks(texts):
            found, features = statistics(chunk)
            counts.append(found)
            scores.append(trees.score(features))
        columns = [pa.array(x.astype(np.int64)) for x in np.concatenate(counts).T]
        return pa.StructArray.from_arrays([*columns, pa.array(np.concatenate(scores))], fields=list(_VERDICT))

    found = docs.withColumn("__verdict", verdict("text"))
    n_words, repeats = F.col("__verdict.n_words"), F.col("__verdict.n_repeat_words")
    failed = (n_words < 50) | (100 * repeats > 50 * n_words)
    new = {name: F.col(f"__verdict.{name}") for name in STATISTICS}
    new |= {"base_failed": failed, "kept": ~failed & (F.col("__verdict.score") >= least_score)}
    return found.withColumns({prefix + name: column for name, column in new.items()}).drop("__verdict")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    judged = judge(docs, train(docs, labels), prefix="__rule_")
    return judged.where("__rule_kept").select(*(F.col(f"`{c}`") for c in docs.columns))
