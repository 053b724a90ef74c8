"""The trie of a conversation table: what conversations share, turn by turn.

Conversations become sequences of turn keys. Those that begin alike go to one
shard, which packs them into a double-array trie and reads the nodes off it.
Beginnings that too many conversations share are split further, so their upper
nodes lie in several shards; the parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerframe.llm.storage import broadcast_ids
from peerframe.session import materialize

SHARD_TURNS = 1_000_000
ID_BLOCK = 1 << 16
_NONE, _FREE = -1, -2

_PARTS = (
    "path string, parent_path string, upper boolean, depth bigint, size bigint, conv_id bigint, parent_conv_id bigint,"
    " n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


def sequences(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in order: conv_id, keys (one digest of role and text a turn), sizes (bytes of text).

    A null turn number comes first, equal ones are ordered by key. Null role
    or text is empty. Turns without conv_id belong to no conversation and are
    left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    found = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    turns = found.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.size").alias("sizes"))


def path_id(keys: Column) -> Column:
    """Name of the trie node that a sequence of keys leads to."""
    return F.md5(F.array_join(keys, ""))


def nodes(found: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every node of the trie of `sequences`, the root (depth 0) included.

    conv_id is the smallest member, that is, conversation beginning with the
    node's turns; parent_conv_id that of its parent. saved_tokens adds up, for
    the node and all below it, the bytes of the last turn times the members but
    one. ends_sha256 hashes the ids of the conversations that end here, in
    ascending order with commas between. Repeated conversations all count. No
    conversations give no rows. A single sequence is never split, so the
    longest one must fit into a task.
    """
    found = materialize(found.select("conv_id", "keys", "sizes", path_id(F.col("keys")).alias("path")), "sequences")
    alike = found.groupBy("path").agg(
        F.first("keys").alias("keys"),
        F.first("sizes").alias("sizes"),
        F.count(F.lit(1)).alias("n"),
        F.min("conv_id").alias("first"),
    )
    alike = materialize(alike.join(ends(found.select("path", "conv_id")), "path"), "distinct-sequences")
    total = alike.agg(F.sum(F.size("keys") + 1)).first()[0] or 0
    shards = max(found.sparkSession.sparkContext.defaultParallelism, -(-2 * total // shard_turns))
    dealt = cut(alike, shard_turns).withColumn(
        "shard", F.pmod(F.xxhash64(path_id(F.slice("keys", 1, F.col("cut")))), F.lit(shards))
    )
    parts = materialize(dealt.groupBy("shard").applyInArrow(shard_nodes, _PARTS), "trie-parts")
    upper = materialize(merge_upper(parts.where("upper")), "upper-nodes")
    above = upper.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    all_nodes = parts.where("not upper").unionByName(upper, allowMissingColumns=True)
    placed = all_nodes.join(above, "parent_path", "left")
    placed = placed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return placed.select(*columns).fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def cut(alike: DataFrame, shard_turns: int) -> DataFrame:
    """Add the number of first turns that decide a sequence's shard.

    It doubles while the sequences that share them hold more than `shard_turns` turns.
    """
    alike, depth = alike.withColumn("cut", F.lit(1)), 1
    while True:
        begins = path_id(F.slice("keys", 1, depth))
        groups = alike.where(F.col("cut") == depth).groupBy(begins.alias("begins"))
        sizes = groups.agg(F.sum(F.size("keys") + 1).alias("turns"), F.max(F.size("keys")).alias("longest"))
        # Each of these holds many turns, so there are few.
        large = sizes.where((F.col("turns") > shard_turns) & (F.col("longest") > depth)).select("begins")
        large = materialize(large, "large-beginnings")
        if large.isEmpty():
            return alike
        large = large.withColumn("deeper", F.lit(True))
        alike = alike.withColumn("begins", begins).join(broadcast_ids(large), "begins", "left").drop("begins")
        deeper = F.col("deeper").isNotNull() & (F.col("cut") == depth)
        alike = alike.withColumn("cut", F.when(deeper, 2 * depth).otherwise(F.col("cut"))).drop("deeper")
        depth *= 2


def ends(found: DataFrame) -> DataFrame:
    """Hash of the conversation ids of every path, in ascending order.

    Ids are first joined to blocks of text wherever they lie, so the task that
    must hash a common path in one go reads blocks, not rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1]), len(paths)]
            spans = [(k, min(k + ID_BLOCK, j)) for i, j in zip(starts, starts[1:]) for k in range(i, j, ID_BLOCK)]
            blocks = [[paths[i], ids[i], ",".join(map(str, ids[i:j]))] for i, j in spans]
            yield _batch(blocks, ["path", "first", "ids"], [pa.string(), pa.int64(), pa.string()])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if name == path:
                    state.update(b",")
                else:
                    if state:
                        done.append([path, state.hexdigest()])
                    path, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield _batch(done, ["path", "ends_sha256"], [pa.string(), pa.string()])
        if state:
            yield _batch([[path, state.hexdigest()]], ["path", "ends_sha256"], [pa.string(), pa.string()])

    ordered = found.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = ordered.mapInArrow(join, "path string, first bigint, ids string")
    return blocks.repartition("path").sortWithinPartitions("path", "first").mapInArrow(
        digest, "path string, ends_sha256 string"
    )


def _batch(rows: list[list], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


class DoubleArray:
    """A trie over sequences of dense ids in two arrays.

    The child of state s under label c is base[s] + c, if check of that slot is
    s. The root is state 0. A base may be negative.
    """

    def __init__(self, labels: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.base, self.check = np.zeros(1, np.int64), np.full(1, _NONE)
        self.lowest = 1
        width = int(labels.max()) + 1 if len(labels) else 1
        state, live, depth = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
        while len(live := live[lengths[live] > depth]):
            edges, which = np.unique(state[live] * width + labels[starts[live] + depth], return_inverse=True)
            state[live] = self._place(*np.divmod(edges, width))[which]
            depth += 1

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, _FREE))

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Find slots for new children, listed by parent, and return them."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        ends, slots = np.append(starts[1:], len(parents)), np.empty(len(parents), np.int64)
        several = ends - starts > 1
        for i, j in zip(starts[several].tolist(), ends[several].tolist(), strict=True):
            base = self._fit(labels[i:j])
            slots[i:j] = base + labels[i:j]
            self.base[parents[i]], self.check[slots[i:j]] = base, parents[i]
        # Single children fill the gaps.
        single = starts[~several]
        self._reach(self.lowest + len(single) + int(np.count_nonzero(self.check != _FREE)))
        gaps = self.lowest + np.flatnonzero(self.check[self.lowest :] == _FREE)[: len(single)]
        slots[single] = gaps
        self.base[parents[single]], self.check[gaps] = gaps - labels[single], parents[single]
        self.lowest = int(gaps[-1]) + 1 if len(gaps) else self.lowest
        return slots

    def _fit(self, labels: np.ndarray, tries: int = 64) -> int:
        """Base under which the slots of all labels (ascending) are free."""
        spread = labels - labels[0]
        near = self.lowest + np.flatnonzero(self.check[self.lowest : self.lowest + 64 * tries] == _FREE)[:tries]
        for slot in [*near.tolist(), len(self.check)]:
            self._reach(slot + int(spread[-1]) + 1)
            if (self.check[slot + spread] == _FREE).all():
                return slot - int(labels[0])
        raise AssertionError("slots past the end are free")

    def walk(self, state: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Children of the states under the labels, which must exist."""
        child = self.base[state] + labels
        if not np.array_equal(self.check[child], state):
            raise KeyError("no such node")
        return child


def shard_nodes(table: pa.Table) -> pa.Table:
    """Nodes of the sequences of a shard; for upper ones, which other shards may hold too, this shard's part."""
    keys = table["keys"].combine_chunks()
    starts = np.asarray(keys.offsets, np.int64)[:-1] - keys.offsets[0].as_py()
    lengths = np.diff(np.asarray(keys.offsets, np.int64))
    turns = keys.flatten()
    labels = np.asarray(turns.dictionary_encode().indices, np.int64)
    sizes = np.asarray(table["sizes"].combine_chunks().flatten(), np.int64)
    n, first, cuts = (table[name].to_numpy() for name in ("n", "first", "cut"))
    trie = DoubleArray(labels, starts, lengths)

    slots = len(trie.check)
    depth, size, convs, children, leaves, saved = np.zeros((6, slots), np.int64)
    members, example = np.full(slots, np.iinfo(np.int64).max), np.zeros(slots, np.int64)
    upper, ended = np.zeros(slots, bool), np.full(slots, -1)
    state, live, level, levels = np.zeros(len(n), np.int64), np.arange(len(n)), 0, []
    while len(live):
        at = state[live]
        np.add.at(convs, at, n[live])
        np.minimum.at(members, at, first[live])
        depth[at], example[at], upper[at] = level, live, level < cuts[live]
        if level:
            size[at] = sizes[starts[live] + level - 1]
        levels.append(np.unique(at))
        stops = lengths[live] == level
        ended[at[stops]] = live[stops]
        live = live[~stops]
        state[live] = trie.walk(state[live], labels[starts[live] + level])
        level += 1
    for level in reversed(levels[1:]):
        np.add.at(children, trie.check[level], ~upper[level])
    for level in reversed(levels):
        whole = ~upper[level]
        leaves[level] += whole & (children[level] == 0)
        saved[level] += np.where(whole, (convs[level] - 1) * size[level], 0)
        if level[0]:
            np.add.at(leaves, trie.check[level], leaves[level])
            np.add.at(saved, trie.check[level], saved[level])

    found = np.concatenate(levels)
    parent = trie.check[found]
    below = (parent >= 0) & upper[parent]

    def path(node: int) -> str:
        begin = int(starts[example[node]])
        return hashlib.md5("".join(turns[begin : begin + int(depth[node])].to_pylist()).encode()).hexdigest()

    paths = {node: path(node) for node in found[upper[found]].tolist()}
    hashes = table["ends_sha256"].to_pylist()
    return pa.table(
        {
            "path": pa.array([paths.get(node) for node in found.tolist()], pa.string()),
            "parent_path": pa.array(
                [paths[p] if is_below else None for p, is_below in zip(parent.tolist(), below.tolist(), strict=True)],
                pa.string(),
            ),
            "upper": upper[found],
            "depth": depth[found],
            "size": size[found],
            "conv_id": members[found],
            "parent_conv_id": pa.array(members[parent], pa.int64(), mask=below | (parent < 0)),
            "n_convs": convs[found],
            "n_children": children[found],
            "n_leaves": leaves[found],
            "saved_tokens": saved[found],
            "ends_sha256": pa.array([hashes[i] if i >= 0 else None for i in ended[found].tolist()], pa.string()),
        }
    )


def merge_upper(parts: DataFrame) -> DataFrame:
    """Add up the parts of upper nodes, then what upper nodes themselves add to all above them."""
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("path", "parent_path", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    merged = materialize(merged, "merged-upper-nodes")
    children = merged.where("parent_path is not null").groupBy(F.col("parent_path").alias("path"))
    merged = merged.join(children.agg(F.count(F.lit(1)).alias("more")), "path", "left")
    merged = merged.withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    own = merged.select(
        "path",
        F.col("parent_path").alias("up"),
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    # After each pass the sums cover descendants twice as far down, and `up` points twice as far up.
    deepest, reach = merged.agg(F.max("depth")).first()[0] or 0, 1
    while reach <= deepest:
        own = materialize(own, "upper-sums")
        given = own.where("up is not null").groupBy(F.col("up").alias("path"))
        given = given.agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
        higher = own.select(F.col("path").alias("up"), F.col("up").alias("higher"))
        own = own.join(given, "path", "left").join(higher, "up", "left").select(
            "path",
            F.col("higher").alias("up"),
            (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved"),
        )
        reach *= 2
    merged = merged.join(own.select("path", "leaves", "saved"), "path")
    return merged.select(
        "path", "parent_path", "depth", "conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
        "ends_sha256",
    )
