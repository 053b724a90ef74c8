"""Join of documents whose sets of word shingles are nearly equal.

Two sets of Jaccard similarity t share a token among the first
n - ceil(t * n) + 1 tokens of each, whatever order all tokens are put in. One
order, rare tokens first, finds candidates; they must also share such a prefix
token under two other orders before their whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peerframe.llm.components import merge
from peerframe.llm.storage import broadcast_ids, free_buffers
from peerframe.llm.textscan import Chunk, byte_codes, chunks, mix, windows
from peerframe.session import materialize

SLOT_BITS = 20
SLICES = 32
STAR_ROUNDS = 2
BIT_WORDS = 32
BLOCK_NODES = 256


def shingles(chunk: Chunk, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and where each text's begin and end.

    A text of fewer than `width` words has one shingle, the whole sequence; a
    text without words has none. A-Z count as a-z.
    """
    words = chunk.spans(chunk.running(byte_codes(lower=True)), chunk.starts, chunk.ends)
    n_words = chunk.n_words
    each = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    at = np.append(0, np.cumsum(each))
    begin = np.repeat(chunk.words_at[:-1] - at[:-1], each) + np.arange(at[-1])
    runs = windows(words, width)
    out = runs[np.minimum(begin, len(runs) - 1)] if len(runs) else np.zeros(len(begin), np.uint64)
    for n in range(1, width):
        short = np.flatnonzero(n_words == n)
        if len(short):
            first = chunk.words_at[short]
            key = np.full(len(short), n, np.uint64)
            for i in range(n):
                key = mix(key * np.uint64(0xC4CEB9FE1A85EC53) + words[first + i])
            out[at[short]] = key
    return out, at


def distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def prefix_length(n: int, percent: int) -> int:
    return n + (-percent * n // 100) + 1 if n else 0


def slot_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def rarity(docs: DataFrame, width: int) -> np.ndarray:
    """A rank for each hash slot, 0 for usual ones and more the further a slot's count of shingles lies above them.

    The counts cover all documents. Their number is fixed, so what the driver
    gathers does not grow; with more documents, only shingles that stand out
    from the rest of their slot rank high. Any ranks give right results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int32)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                total += np.bincount(slot_of(shingles(chunk, width)[0]), minlength=len(total)).astype(np.int32)
        parts = [x.tobytes() for x in np.split(total, SLICES)]
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << SLOT_BITS) // SLICES, np.int64)
        for batch in batches:
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_buffer(), np.int32)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()])], ["slice", "counts"])

    schema = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    if not rows:
        return np.zeros(1 << SLOT_BITS, np.uint8)
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.slice)])
    usual = np.median(counts)
    above = np.maximum(counts - usual - 4 * np.sqrt(usual), 1)
    return np.ceil(np.log2(above)).astype(np.uint8)


def describe(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's number of shingles, a key that equal sets share, a bit map and its rarest-first prefix.

    `middle` is the mean rank of the prefix: high for the documents in the
    middle of a group of copies, which have no shingles of their own.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rarity(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                keys, at = shingles(chunk, width)
                counts, nodes, middle, bits, prefixes = [], [], [], [], []
                for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                    own = distinct(keys[i:j])
                    counts.append(len(own))
                    nodes.append(set_key(own))
                    bits.append(bit_map(own))
                    rank = ranks.value[slot_of(own)]
                    n = prefix_length(len(own), percent)
                    order = (rank.astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8))
                    chosen = np.argpartition(order, n - 1)[:n] if n else np.zeros(0, np.int64)
                    middle.append(float(rank[chosen].mean()) if n else 0.0)
                    prefixes.append(own[chosen])
                sizes = np.append(0, np.cumsum([len(p) for p in prefixes]))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(chunk.first, len(chunk)),
                        pa.array(counts, pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.array(middle, pa.float64()),
                        pa.array(bits, pa.binary()),
                        pa.ListArray.from_arrays(
                            pa.array(sizes, pa.int32()), pa.array(np.concatenate(prefixes).view(np.int64))
                        ),
                    ],
                    ["doc_id", "n_shingles", "node", "middle", "bits", "prefix"],
                )
        free_buffers()

    schema = "doc_id bigint, n_shingles bigint, node bigint, middle double, bits binary, prefix array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def set_key(own: np.ndarray) -> int | None:
    """64-bit hash of a whole set; none for the empty set."""
    if not len(own):
        return None
    total = mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def whole_sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The sorted sets of the documents in `chosen` (doc_id, node)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                keys, at = shingles(chunk, width)
                sets = [distinct(keys[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)]
                columns = [
                    batch.column(0).slice(chunk.first, len(chunk)),
                    pa.array([x.tobytes() for x in sets], pa.binary()),
                ]
                yield pa.record_batch(columns, ["node", "set"])
        free_buffers()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(broadcast_ids(chosen.select("doc_id", "node")), "doc_id").select("node", "text")
    return texts.mapInArrow(run, "node bigint, set binary")


def bit_map(own: np.ndarray) -> bytes:
    """A bit for each hash slot, set if the set has a member there.

    There are 64 * BIT_WORDS slots, doubled until each member has at least
    four, so that the maps of long texts tell them apart as well.
    """
    size = 64 * BIT_WORDS
    while size < 4 * len(own):
        size *= 2
    bits = np.zeros(size, bool)
    bits[(own % np.uint64(size)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def fold(bits: bytes, size: int = 8 * BIT_WORDS) -> bytes:
    """The bit map of the same set with fewer slots, `size` bytes of them."""
    if len(bits) == size:
        return bits
    return np.bitwise_or.reduce(np.frombuffer(bits, np.uint64).reshape(-1, size // 8), axis=0).tobytes()


def differing_bits(x: list[bytes], y: list[bytes]) -> np.ndarray:
    """For each pair of bit maps, in how many slots they differ once the larger is folded to the smaller."""
    sizes = [min(len(a), len(b)) for a, b in zip(x, y, strict=True)]
    a, b = (np.frombuffer(b"".join(map(fold, maps, sizes)), np.uint64) for maps in (x, y))
    total = np.append(0, np.cumsum(np.bitwise_count(a ^ b), dtype=np.int64))
    return np.diff(total[np.append(0, np.cumsum(sizes, dtype=np.int64) // 8)])


def can_reach(members: np.ndarray, differ: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets of so many members in all, whose bit maps differ in so many bits, can reach the similarity.

    Each bit that only one set has stands for at least one member that the
    other lacks, so no pair that reaches the similarity is turned away.
    """
    return (100 + percent) * (members - differ) >= 2 * percent * members


def promising(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their bit maps do not rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = differing_bits(batch["x"].to_pylist(), batch["y"].to_pylist())
            keep = can_reach(batch["n"].to_numpy() + batch["m"].to_numpy(), differ, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sketches = members.select("node", "n", "bits")
    joined = pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b")
    return joined.select("a", "b", "n", "m", "x", "y").mapInArrow(run, "a bigint, b bigint")


def all_pairs(apart: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes with different labels that share a token and can reach the similarity.

    `apart` has token, node, n and label. Tokens of few nodes are joined with
    themselves. The nodes of the others are dealt into blocks, and every two
    blocks meet in a group of bounded size, where bit maps turn most pairs away.
    """
    sizes = apart.groupBy("token").agg(F.ceil(F.count("*") / BLOCK_NODES).alias("blocks"))
    apart = apart.join(sizes, "token")
    few = apart.where("blocks = 1")
    others = few.select("token", F.col("node").alias("a"), F.col("n").alias("m"), F.col("label").alias("other"))
    fits = (F.col("label") < F.col("other")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    pairs = few.alias("x").join(others.alias("y"), (F.col("x.token") == F.col("y.token")) & fits)
    pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))

    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        bits = np.stack([np.frombuffer(fold(x), np.uint64) for x in rows["bits"].to_pylist()])
        node, n, label, block = (rows[c].to_numpy() for c in ("node", "n", "label", "block"))
        x, y = np.flatnonzero(block == key[1].as_py()), np.flatnonzero(block == key[2].as_py())
        differ = np.zeros((len(x), len(y)), np.uint16)
        for i in range(BIT_WORDS):
            differ += np.bitwise_count(bits[x, i, None] ^ bits[None, y, i])
        fits = can_reach(n[x, None] + n[None, y], differ, percent)
        i, j = np.nonzero(fits & (label[x, None] != label[None, y]))
        a, b = node[x[i]], node[y[j]]
        yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    many = apart.where("blocks > 1").withColumn("block", block).join(members.select("node", "bits"), "node")
    many = many.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    many = many.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    return pairs.union(many.groupBy("token", "low", "high").applyInArrow(compare, "a bigint, b bigint"))


def verify(pairs: DataFrame, docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the similarity; `members` names a document for each node."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(whole_sets(docs, members.join(broadcast_ids(nodes), "node", "left_semi"), width), "shingle-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [
                similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                for x, y in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
        free_buffers()

    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(run, "a bigint, b bigint")


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity.

    The sets lie in ascending hash order, so their first tokens are the prefix
    under that order and their last ones the prefix under the reverse order.
    """
    p, q = prefix_length(len(x), percent), prefix_length(len(y), percent)
    if not (meet(x[:p], y[:q]) and meet(x[-p:], y[-q:])):
        return False
    common = meet(x, y)
    return 100 * common >= percent * (len(x) + len(y) - common)


def meet(x: np.ndarray, y: np.ndarray) -> int:
    both = np.sort(np.concatenate([x, y]))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document its number of shingles and its component: doc_id, n_shingles, component_id.

    Documents link when their sets of `width`-word shingles have a Jaccard
    similarity of `percent` in a hundred or more; component_id is the smallest
    document id that links lead to. Null and empty texts link with nothing.
    Rows that repeat a document id are each judged by their own text.

    Equal sets count once. Within each prefix token's documents, first only one
    pivot is compared with the rest; what is linked by then needs no further
    pairs. All pairs of documents that are still apart are then compared, so no
    link between components is lost.
    """
    found = materialize(describe(docs, width, percent), "shingled")
    tokens = found.where("node is not null").select("node", "n_shingles", "middle", F.explode("prefix").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    posts = tokens.join(shared.select("token"), "token").groupBy("token", "node")
    posts = posts.agg(F.min("n_shingles").alias("n"), F.min("middle").alias("middle"))
    # Sets can only be similar to sets of about their size: keep those with such a neighbour.
    by_size = Window.partitionBy("token").orderBy("n", "node")
    posts = posts.withColumns({"less": F.lag("n").over(by_size), "more": F.lead("n").over(by_size)})
    posts = posts.where((100 * F.col("less") >= percent * F.col("n")) | (100 * F.col("n") >= percent * F.col("more")))
    posts = materialize(posts.drop("less", "more"), "posts")
    members = found.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"), F.first("n_shingles").alias("n"))
    members = materialize(members.join(posts.select("node").distinct(), "node", "left_semi"), "members")

    labels, tested = None, []
    for turn in range(STAR_ROUNDS + 1):
        apart = posts.withColumn("label", F.col("node"))
        if labels is not None:
            apart = posts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
            mixed = apart.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"))
            apart = apart.join(mixed.where("low < high").select("token"), "token")
        if turn < STAR_ROUNDS:
            rank = -F.col("middle") if turn == 0 else F.xxhash64(F.lit(turn), "node")
            pivot = F.min(F.struct(rank, F.xxhash64("node"), F.struct(F.col("node").alias("a"), F.col("n").alias("m"), F.col("label").alias("other"))))
            others = apart.groupBy("token").agg(pivot["col3"].alias("p")).select("token", "p.*")
            fits = (F.col("label") != F.col("other")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
            pairs = apart.alias("x").join(others.alias("y"), (F.col("x.token") == F.col("y.token")) & fits)
            pairs = pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b"))
        else:
            pairs = all_pairs(apart, members, percent)
        pairs = pairs.distinct()
        for earlier in tested:
            pairs = pairs.join(earlier, ["a", "b"], "left_anti")
        tested.append(materialize(promising(pairs, members, percent), "pairs"))
        labels = merge(labels, materialize(verify(tested[-1], docs, members, width, percent), "verified"))

    documents = found.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    # Documents without words stand alone, each under its own id.
    documents = documents.withColumn("root", F.coalesce("label", "node"))
    smallest = documents.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return documents.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each component, the one with the smallest id stays.

    Documents without an id stay, as nothing names them. Of rows that repeat
    both id and text one stays; rows that share only an id are judged by their
    own texts, and all stay if one of them does.
    """
    ids = near_duplicates(docs, width, percent).groupBy(F.col("doc_id").alias("__kept")).agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("__first"), (F.count("*") > 1).alias("__repeated")
    )
    kept = materialize(ids.where("__first").drop("__first"), "kept-documents")
    marked = docs.join(broadcast_ids(kept), F.col("doc_id") == F.col("__kept"), "left")
    single = marked.where("doc_id is null or not __repeated").select(*docs.columns)
    if kept.where("__repeated").isEmpty():
        return single
    return single.union(marked.where("__repeated").dropDuplicates(["doc_id", "text"]).select(*docs.columns))
