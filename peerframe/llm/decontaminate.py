"""Search for benchmark items inside documents, edited copies included.

Random walks turn word edits into few differing places: a walk starts at a
word, notes the word it stands on at every step, and then stays or goes on, as
a hash of that word says. Two walks that an edit has set apart soon meet again.
A key hashes the words of a few sampled steps of a walk. Each document is
walked from every word, and the keys are looked up among those of all walks
inside the items. Several independent walks make up for keys that hold an
edit. Each hit is then checked by exact edit distance, so nothing is found
falsely; of items with edits spread in the worst way, at least 95 in 100 are found.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerframe.llm.storage import broadcast_ids, free_buffers
from peerframe.llm.textscan import Chunk, byte_codes, chunks, mix, windows
from peerframe.session import materialize

EDITED_WORDS = 12
BLOCK_BYTES = 8 << 20
WALKS = 6
STEPS = 10
SAMPLES = 6
LEAST_PLACES = 4


def word_hashes(chunk: Chunk) -> np.ndarray:
    """Hashes of all words; A-Z count as a-z, and ASCII punctuation after a word does not count."""
    codes = byte_codes(lower=True)
    codes[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 0
    return chunk.spans(chunk.running(codes), chunk.starts, chunk.ends)


def allowed_edits(n_words: int, share: float) -> int:
    return math.floor(n_words * share) if n_words >= EDITED_WORDS else 0


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between the item and any stretch of the text, and where the first such stretch ends."""
    row, steps = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item.tolist(), 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.append(i, best) - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def walk_keys(words: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the walk from every word: its key, the last word sampled, and the number of different places sampled.

    Past the last word the walk stands on a word of hash 0.
    """
    sampled = np.random.default_rng(walk).permutation(STEPS)[:SAMPLES]
    ahead = np.append(words, np.zeros(STEPS, np.uint64))
    turns = (mix(ahead ^ mix(np.array([walk + 1], np.uint64))) >> np.uint64(32)).astype(np.int64)
    at = np.arange(len(words))
    key, last, places = np.zeros(len(words), np.uint64), np.full(len(words), -1), np.zeros(len(words), np.int64)
    for step in range(sampled.max() + 1):
        if step in sampled:
            key = key * np.uint64(0xFF51AFD7ED558CCD) + ahead[at]
            places += at > last
            last = at
        at = at + (turns[at] >> step & 1)
    return mix(key + np.uint64(walk)), last, places


class KeyTable:
    """Sorted keys with the item and the word of it that each belongs to."""

    def __init__(self, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys, entries = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(keys, kind="stable")
        self.keys, self.entries = keys[order], entries[order]
        # A table of leading bits, about one in 32 of them set, spares most searches.
        self.shift = np.uint64(64 - min(28, max(16, len(keys).bit_length() + 5)))
        self.filter = np.zeros(1 << (64 - int(self.shift)), bool)
        self.filter[self.keys >> self.shift] = True

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """For each entry with the key of a place: item, place minus the item's word, place."""
        places = np.flatnonzero(self.filter[keys >> self.shift])
        low, high = (np.searchsorted(self.keys, keys[places], side) for side in ("left", "right"))
        n = high - low
        entries = self.entries[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        places = np.repeat(places, n)
        return np.column_stack([entries[:, 0], places - entries[:, 1], places])


class Items:
    """Word hashes of benchmark items, and an index of their keys.

    Items that must occur unchanged are looked up by the hash of all their words.
    """

    def __init__(self, rows: list[tuple[int, str]], least_words: int, share: float) -> None:
        self.share = share
        same = defaultdict(list)
        texts = pa.array([text for _, text in rows], pa.string())
        for chunk in chunks(texts):
            words = word_hashes(chunk)
            for i, (a, b) in enumerate(zip(chunk.words_at[:-1], chunk.words_at[1:], strict=True)):
                if b - a >= least_words and b > a:
                    same[words[a:b].tobytes()].append(rows[chunk.first + i][0])
        self.words = [np.frombuffer(x, np.uint64) for x in same]
        self.ids = list(same.values())
        whole, walked = defaultdict(list), [[] for _ in range(WALKS)]
        for i, words in enumerate(self.words):
            if not allowed_edits(len(words), share):
                whole[len(words)].append((windows(words, len(words)), np.array([[i, 0]])))
                continue
            for walk, found in enumerate(walked):
                keys, last, places = walk_keys(words, walk)
                good = np.flatnonzero((last < len(words)) & (places >= LEAST_PLACES))
                found.append((keys[good], np.column_stack([np.full(len(good), i), good])))
        self.whole = {n: KeyTable(found) for n, found in whole.items()}
        self.walked = [KeyTable(found) for found in walked if found]

    def hits(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Rows of item, and the word at which it would begin."""
        for n, table in self.whole.items():
            yield table.look_up(windows(words, n))
        for walk, table in enumerate(self.walked):
            yield table.look_up(walk_keys(words, walk)[0])

    def search(self, words: np.ndarray, words_at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, edits and end of the best match, for each text and item that match."""
        spots = defaultdict(set)
        for found in self.hits(words):
            texts = np.searchsorted(words_at, found[:, 2], "right") - 1
            for text, item, begin in zip(texts.tolist(), found[:, 0].tolist(), found[:, 1].tolist(), strict=True):
                spots[text, item].add(begin)
        for (text, item), begins in sorted(spots.items()):
            own, best = self.words[item], None
            most, first, last = allowed_edits(len(own), self.share), int(words_at[text]), int(words_at[text + 1])
            begins = sorted(begins)
            for begin in begins:
                if begin >= first and begin + len(own) <= last and np.array_equal(words[begin : begin + len(own)], own):
                    best = 0, begin + len(own) - first
                    break
            # Hits that lie near each other are checked as one stretch.
            splits = [i for i, (x, y) in enumerate(zip(begins, begins[1:]), 1) if y - x > 2 * most]
            for i, j in zip([0, *splits], [*splits, len(begins)]) if most and not best else ():
                a, b = max(begins[i] - 2 * most, first), min(begins[j - 1] + len(own) + 2 * most, last)
                edits, end = edit_distance_within(own, words[a:b])
                if edits <= most and (best is None or edits < best[0]):
                    best = edits, a + end - first
            if best:
                yield text, item, *best


def find_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.15, least_words: int = 1) -> DataFrame:
    """Benchmark items that documents hold: doc_id, item_id, edits, end_word.

    An item counts as held when some stretch of the document's words is within
    `share` times the item's words of edits; items of under EDITED_WORDS words must
    occur unchanged. Each document and item have one row, for the best match;
    end_word is the number of the document's words up to its end. Null texts
    are empty. Items of under `least_words` words are not searched for.

    Items are sent to the tasks in blocks of at most about BLOCK_BYTES of text,
    a pass over the documents for each.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    out = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(sorted((r.item_id, r.text) for r in rows))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Items(shared.value, least_words, share)
            for batch in batches:
                ids = batch.column(0)
                found = [
                    (ids[chunk.first + text].as_py(), item_id, edits, end)
                    for chunk in chunks(batch.column(1))
                    for text, item, edits, end in index.search(word_hashes(chunk), chunk.words_at)
                    for item_id in index.ids[item]
                ]
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(4)]
                yield pa.record_batch(columns, ["doc_id", "item_id", "edits", "end_word"])
            free_buffers()

        schema = "doc_id bigint, item_id bigint, edits bigint, end_word bigint"
        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        out = found if out is None else out.union(found)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 8) -> DataFrame:
    """The documents that hold no benchmark item of `least_words` words or more.

    Shorter items, such as single words, stand in clean documents as well.
    """
    held = materialize(find_items(docs, benchmark, least_words=least_words).select(F.col("doc_id").alias("__held")).distinct(), "leaks")
    return docs.join(broadcast_ids(held), F.col("doc_id") == F.col("__held"), "left_anti")
