"""Spelling variants: words of a corpus that are one edit apart, found through FM-indexes.

An edit leaves one half of a word as it is. So two words that are near share
their first or their last half, and every group of words that share a half is
searched on its own: the index matches that half exactly, then goes on across
the other half with one error. For first halves the index holds the words
backwards, so that both searches extend in the direction in which an FM-index
can.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.llm.storage import broadcast_ids
from peerframe.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
LEAST = 7
TIMES = 10
SHARD_WORDS = 100_000

_FOUND = "word string, n_near bigint, near_n bigint, near string"


def letter_runs(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """All runs of at least `least` letters, A-Z in lower case, a row for every time they occur: doc_id, run.

    Null texts have none. Rows count as often as they are repeated.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", runs.alias("run")).withColumn("run", F.translate("run", upper, upper.lower()))


def word_counts(words: DataFrame, least: int = LEAST, often: int = 2) -> DataFrame:
    """Words of at least `least` characters that occur `often` times or more, with their number n."""
    counted = words.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= often)


def variants(counts: DataFrame, least: int = LEAST, times: int = TIMES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """For every word its usual form and what it is a variant of in the end: word, form, root, n, n_near, form_n.

    `counts` has distinct words of at least `least` characters and how often
    each occurs. Near words differ by one inserted, deleted or replaced
    character; n_near is their number. The form is the most frequent of them,
    the first in code-point order among equals, if it occurs at least `times`
    as often as the word; else null. The root follows forms to the last one.
    """
    counts = materialize(counts.where("word is not null").select("word", F.col("n").cast("long")), "word-counts")
    near = near_words(counts, least, shard_words)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    merged = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    joined = counts.join(merged, "word", "left")
    usual = -F.col("best.n") >= times * F.col("n")
    found = joined.select(
        "word",
        F.when(usual, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    found = materialize(found, "word-forms")
    most = found.agg(F.max("n")).first()[0] or 1
    roots = follow(found.where("form is not null").select("word", F.col("form").alias("root")), int(math.log(most, times)) + 1)
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow(links: DataFrame, longest: int) -> DataFrame:
    """Replace each root by the end of its chain of links; no chain is longer than `longest`."""
    reach = 1
    while reach < longest:
        links = materialize(links, "word-roots")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        reach *= 2
    return links


def near_words(counts: DataFrame, least: int, shard_words: int) -> DataFrame:
    """Number and most frequent one of the near words that each group finds; every near pair lies in one group.

    A group belongs to a length m and holds the words of m and m + 1 characters
    that share their first (side 0) or last (side 1) m // 2 characters. Small
    groups are put together. A large one is dealt to several indexes, and all its
    words are looked up in each.
    """
    length = F.length("word")
    wanted = F.array(*(F.struct((length - d).alias("m"), F.lit(side).alias("side")) for d in (0, 1) for side in (0, 1)))
    rows = counts.select("word", "n", F.inline(wanted)).where(F.col("m") >= least)
    half = F.floor(F.col("m") / 2).cast("int")
    shared = F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.expr("right(word, m div 2)"))
    rows = rows.withColumn("shared", shared)
    groups = ["m", "side", "shared"]
    sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > shard_words)
    sizes = materialize(sizes.withColumn("indexes", F.ceil(F.col("words") / shard_words)), "large-word-groups")
    total = 4 * counts.count()
    shards = max(counts.sparkSession.sparkContext.defaultParallelism, -(-total // shard_words))
    rows = rows.join(broadcast_ids(sizes.drop("words")), groups, "left")
    index = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("indexes") - 1, F.lit(0))))
    rows = rows.withColumn("index", index)
    is_large = F.col("indexes").isNotNull()
    rows = rows.withColumn(
        "indexed", ~is_large | (F.pmod(F.xxhash64("word"), F.coalesce("indexes", F.lit(1))) == F.col("index"))
    )
    rows = rows.withColumn("large", F.when(is_large, F.concat("m", F.lit(" "), "shared"))).withColumn(
        "shard", F.when(is_large, F.col("index")).otherwise(F.pmod(F.xxhash64("m", "shared"), F.lit(shards)))
    )
    return rows.select("side", "large", "shard", "word", "n", "m", "indexed").groupBy("side", "large", "shard").applyInArrow(
        search_shard, _FOUND
    )


class WordIndex:
    """FM-index of distinct words, read from their ends.

    Each word has its own end mark, and marks rank by word, so an interval of
    suffix ranks holds the words that end in what was read so far.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray) -> None:
        """`codes` are the characters (from 1) of all words in turn."""
        words = len(lengths)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(codes) + words, np.int64)
        is_letter = np.ones(len(text), bool)
        is_letter[ends] = False
        text[is_letter] = codes
        rank = text + words - 1
        rank[ends] = np.arange(words)
        reach = 1
        while True:
            following = np.zeros(len(text), np.int64)
            following[:-reach] = rank[reach:] + 1
            order = np.argsort(rank * (len(text) + rank.max() + 2) + following, kind="stable")
            pair = np.stack([rank[order], following[order]])
            rank[order] = np.cumsum(np.append(0, (pair[:, 1:] != pair[:, :-1]).any(axis=0)))
            if rank[order[-1]] == len(text) - 1:
                break
            reach *= 2
        self.words, self.size = words, len(text) + 1
        self.before = text[order - 1]
        # Symbols before the suffixes, by symbol and rank: a search in it is a step of the index.
        self.steps = np.sort(self.before * self.size + np.arange(len(text)))
        self.whole = np.flatnonzero(self.before == 0)
        self.word_of_whole = np.searchsorted(ends, order[self.whole])

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after reading one more symbol; an empty one has low == high."""
        at = symbols * self.size
        return np.searchsorted(self.steps, at + low), np.searchsorted(self.steps, at + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All symbols that can be read next: for each, the number of its interval, and the symbol."""
        intervals, which = np.unique(low * self.size + high, return_inverse=True)
        lows, highs = np.divmod(intervals, self.size)
        sizes = highs - lows
        ranks = np.arange(sizes.sum()) + np.repeat(lows - np.cumsum(sizes) + sizes, sizes)
        width = int(self.before.max()) + 1
        edges = np.unique(np.repeat(np.arange(len(intervals)), sizes) * width + self.before[ranks])
        owner, symbol = np.divmod(edges, width)
        owner, symbol = owner[symbol > 0], symbol[symbol > 0]
        begins = np.searchsorted(owner, np.arange(len(intervals) + 1))
        counts = np.diff(begins)[which]
        picked = np.arange(counts.sum()) + np.repeat(begins[which] - np.cumsum(counts) + counts, counts)
        return np.repeat(np.arange(len(which)), counts), symbol[picked]

    def finish(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that has been read as a whole, or -1."""
        at = np.searchsorted(self.whole, low)
        inside = np.append(self.whole, self.size)[at] < high
        return np.where(inside, np.append(self.word_of_whole, -1)[at], -1)


def search(index: WordIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, m: np.ndarray) -> tuple:
    """Pairs (query, word) one edit apart whose first m // 2 symbols agree.

    Queries of m symbols find words of m and m + 1, those of m + 1 find words of m.
    """
    found: list[tuple] = []
    live, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), index.words)
    position = 0
    while len(live):
        ready = position >= m[live] // 2
        q, lo, hi = live[ready], low[ready], high[ready]
        ended = lengths[q] == position
        here = letters[starts[q] + np.minimum(position, lengths[q] - 1)]
        longer = lengths[q] > m[q]
        # Leave a symbol out: the last one of a row of equal ones.
        following = letters[starts[q] + np.minimum(position + 1, lengths[q] - 1)]
        skip = longer & ~ended & ((here != following) | (position + 1 == lengths[q]))
        found.append((q[skip], np.full(skip.sum(), position + 1), lo[skip], hi[skip]))
        # Read another symbol instead of the one that is due, or before it.
        q, lo, hi, here, ended = (x[~longer] for x in (q, lo, hi, here, ended))
        if len(q):
            which, symbol = index.branches(lo, hi)
            other = ended[which] | (symbol != here[which])
            which, symbol = which[other], symbol[other]
            new_low, new_high = index.extend(lo[which], hi[which], symbol)
            found.append((q[which], np.full(len(which), position), new_low, new_high))
            instead = ~ended[which]
            found.append((q[which][instead], np.full(instead.sum(), position + 1), new_low[instead], new_high[instead]))
        go = lengths[live] > position
        live, low, high = live[go], low[go], high[go]
        low, high = index.extend(low, high, letters[starts[live] + position])
        position += 1
    query, at, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
    pairs = []
    while len(query):
        done = at == lengths[query]
        word = index.finish(low[done], high[done])
        pairs.append(np.stack([query[done][word >= 0], word[word >= 0]]))
        query, at, low, high = query[~done], at[~done], low[~done], high[~done]
        low, high = index.extend(low, high, letters[starts[query] + at])
        alive = low < high
        query, at, low, high = query[alive], at[alive] + 1, low[alive], high[alive]
    return tuple(np.concatenate(pairs, axis=1)) if pairs else (np.zeros(0, np.int64),) * 2


def search_shard(table: pa.Table) -> pa.Table:
    """Look up the words of a shard in the index of those that are marked `indexed`."""
    side = table["side"][0].as_py()
    words, n, m, indexed = (table[name].to_pylist() for name in ("word", "n", "m", "indexed"))
    known = sorted({(word, k) for word, k, held in zip(words, n, indexed, strict=True) if held})
    if not known:
        return pa.Table.from_pylist([], _SCHEMA)
    held = [word for word, _ in known]
    held_n = np.array([k for _, k in known])
    direction = 1 if side == 0 else -1
    index_letters, held_lengths = _letters([word[::-direction] for word in held])
    letters, lengths = _letters([word[::direction] for word in words])
    alphabet = np.unique(np.append(index_letters, letters))
    index = WordIndex(np.searchsorted(alphabet, index_letters) + 1, held_lengths)
    starts, m = np.cumsum(lengths) - lengths, np.array(m)
    query, match = search(index, np.searchsorted(alphabet, letters) + 1, starts, lengths, m)
    if side:
        # Pairs that share their first halves as well are found there.
        names: dict[str, int] = {}
        firsts = np.array([names.setdefault(w[: k // 2], len(names)) for w, k in zip(words, m.tolist(), strict=True)])
        even, odd = (
            np.array([names.get(w[: (len(w) - d) // 2], -1) for w in held]) for d in (0, 1)
        )
        other = np.where(held_lengths[match] == m[query], even[match], odd[match])
        query, match = query[firsts[query] != other], match[firsts[query] != other]
    order = np.lexsort((match, -held_n[match], query))
    query, match = query[order], match[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])[: len(query)])
    return pa.table(
        {
            "word": pa.array([words[i] for i in query[first].tolist()], pa.string()),
            "n_near": np.diff(np.append(first, len(query))),
            "near_n": held_n[match[first]],
            "near": pa.array([held[i] for i in match[first].tolist()], pa.string()),
        },
        _SCHEMA,
    )


_SCHEMA = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in turn, and the words' lengths."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters, np.fromiter(map(len, words), np.int64, len(words))
