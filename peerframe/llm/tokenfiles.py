"""Tokenized documents as compressed binary files that decode in parallel.

A folder holds `frequencies`, the table that all blocks share, and `tokens`,
files in ascending order of document id. A token file is a row of blocks, each
followed by one END byte, and then its checkpoints, also followed by END:

  block        header: magic, documents, ids, words, first id's position in the
               file, part of the corpus that the file holds
               document ids (int64), 1 where the id is null (uint8), lengths
               (uint64), coder states (uint64), words (uint32), CRC-32 of all that
  checkpoints  offset of each block (uint64), their number (uint64), magic

All numbers are little-endian. Any block decodes alone, from its checkpoint.
"""

from __future__ import annotations

import posixpath
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peerframe.llm import rans
from peerframe.llm.storage import free_buffers, new_folder, read_raw, write_raw
from peerframe.llm.tokenizing import piece_tokenizer, tokenizer_file
from peerframe.session import materialize

END = b"\n"
BLOCK_IDS = 1 << 19
FILE_IDS = 1 << 24
_HEADER = "<8sQQQQQ"
_BLOCK, _CHECKPOINTS = b"TOKBLOCK", b"TOKINDEX"


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Ids of every document with the end id appended, and each task's id counts in a row of its own.

    Rows of documents have `ids` (little-endian, two bytes each while the
    vocabulary allows, else four); the others have `counts`. A null text is empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        top = max(tokenizer.tokenizer.get_vocab_size(), end_id + 1)
        kind, counts = id_type(top), np.zeros(top, np.int64)
        for batch in batches:
            for first, ids, at in tokenizer.encode(batch.column(1)):
                n = len(at) - 1
                ids = np.insert(ids, at[1:], end_id)
                counts += np.bincount(ids, minlength=top)
                data = pa.py_buffer(ids.astype(kind).tobytes())
                offsets = pa.py_buffer(((at + np.arange(n + 1)) * kind.itemsize).astype(np.int32).tobytes())
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, n),
                        pa.Array.from_buffers(pa.binary(), n, [None, offsets, data]),
                        pa.nulls(n, _COUNTS),
                    ],
                    ["doc_id", "ids", "counts"],
                )
        tokenizer.forget()
        seen = np.flatnonzero(counts)
        pairs = [[{"id": i, "n": n} for i, n in zip(seen.tolist(), counts[seen].tolist(), strict=True)]]
        yield pa.record_batch(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array(pairs, _COUNTS)], ["doc_id", "ids", "counts"]
        )
        free_buffers()

    schema = "doc_id bigint, ids binary, counts array<struct<id:bigint,n:bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


_COUNTS = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, file_ids: int = FILE_IDS) -> None:
    """Tokenize the documents and write them to `path` in ascending order of document id, nulls first."""
    spark = docs.sparkSession
    tokens = materialize(tokenize(docs, tokenizer_file, end_id), "tokens")
    counted = tokens.where("counts is not null").select(F.inline("counts")).groupBy("id").agg(F.sum("n").alias("n"))
    # One row for each id of the vocabulary.
    counted = counted.toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    table = rans.shares(counts)
    write_raw(
        spark.createDataFrame([(bytearray(table.astype("<u4").tobytes()),)], "table binary").coalesce(1),
        posixpath.join(path, "frequencies"),
        END,
    )
    cores = spark.sparkContext.defaultParallelism
    files = max(1, -(-int(counts.sum()) // file_ids), min(cores, int(counts.sum()) // BLOCK_IDS))
    shared = spark.sparkContext.broadcast(table)
    narrow = id_type(vocabulary_size(tokenizer_file, end_id))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BlockWriter(rans.Coder(shared.value), TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, ids in zip(batch.column(0), batch.column(1), strict=True):
                block = writer.add(doc_id.as_py(), np.frombuffer(ids.as_buffer(), narrow))
                if block:
                    yield pa.record_batch([pa.array([block], pa.binary())], ["block"])
        for block in writer.close():
            yield pa.record_batch([pa.array([block], pa.binary())], ["block"])
        free_buffers()

    ordered = tokens.where("ids is not null").select("doc_id", "ids").repartitionByRange(files, "doc_id")
    blocks = ordered.sortWithinPartitions("doc_id", "ids").mapInArrow(run, "block binary")
    write_raw(blocks, posixpath.join(path, "tokens"), END)


def vocabulary_size(tokenizer_file: str, end_id: int) -> int:
    return max(piece_tokenizer(tokenizer_file).tokenizer.get_vocab_size(), end_id + 1)


class BlockWriter:
    """Collects documents into blocks of about BLOCK_IDS ids; a longer document is a block of its own."""

    def __init__(self, coder: rans.Coder, part: int) -> None:
        self.coder, self.part = coder, part
        self.docs: list[int | None] = []
        self.ids: list[np.ndarray] = []
        self.held = self.done = self.offset = 0
        self.offsets: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> bytes | None:
        self.docs.append(doc_id)
        self.ids.append(ids)
        self.held += len(ids)
        return self.flush() if self.held >= BLOCK_IDS else None

    def flush(self) -> bytes:
        state, words = self.coder.encode(np.concatenate(self.ids))
        header = struct.pack(_HEADER, _BLOCK, len(self.docs), self.held, len(words), self.done, self.part)
        body = [
            header,
            np.array([d or 0 for d in self.docs], "<i8").tobytes(),
            bytes(d is None for d in self.docs),
            np.array([len(x) for x in self.ids], "<u8").tobytes(),
            state.astype("<u8").tobytes(),
            words.astype("<u4").tobytes(),
        ]
        block = b"".join(body)
        block += struct.pack("<I", zlib.crc32(block))
        self.offsets.append(self.offset)
        self.offset += len(block) + len(END)
        self.done += self.held
        self.docs, self.ids, self.held = [], [], 0
        return block

    def close(self) -> Iterator[bytes]:
        if self.docs:
            yield self.flush()
        yield np.array([*self.offsets, len(self.offsets)], "<u8").tobytes() + _CHECKPOINTS


def checkpoints(data: memoryview) -> list[int]:
    """Offsets of the blocks of a token file."""
    end = len(data) - len(END) - len(_CHECKPOINTS)
    if end < 8 or data[end : end + len(_CHECKPOINTS)] != _CHECKPOINTS:
        raise ValueError("not a token file, or one that was cut off")
    (n,) = struct.unpack_from("<Q", data, end - 8)
    return np.frombuffer(data[end - 8 * (n + 1) : end - 8], "<u8").tolist()


def decode_block(data: memoryview, at: int, coder: rans.Coder) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Part, position of the first id, document ids, which of them are null, lengths and token ids."""
    magic, n_docs, n_ids, n_words, first, part = struct.unpack_from(_HEADER, data, at)
    sizes = [8 * n_docs, n_docs, 8 * n_docs, 8 * rans.LANES, 4 * n_words]
    cuts = np.cumsum([at + struct.calcsize(_HEADER), *sizes]).tolist()
    if magic != _BLOCK or struct.unpack_from("<I", data, cuts[-1])[0] != zlib.crc32(data[at : cuts[-1]]):
        raise ValueError(f"damaged block at byte {at}")
    doc_ids, null, lengths, state, words = (
        np.frombuffer(data[i:j], kind) for i, j, kind in zip(cuts, cuts[1:], ("<i8", "?", "<u8", "<u8", "<u4"), strict=False)
    )
    return part, first, doc_ids, null, lengths.astype(np.int64), coder.decode(n_ids, state, words)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: doc_id, part, start (position in the part), n_tokens, ids (four bytes each, little-endian)."""
    (table,) = read_raw(spark, posixpath.join(path, "frequencies")).select("content").collect()
    shared = spark.sparkContext.broadcast(np.frombuffer(table.content[: -len(END)], "<u4").astype(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            for content in batch.column(0):
                coder = coder or rans.Coder(shared.value)
                data = memoryview(content.as_buffer())
                for at in checkpoints(data):
                    part, first, doc_ids, null, lengths, ids = decode_block(data, at, coder)
                    upto = np.append(0, np.cumsum(lengths))
                    yield pa.record_batch(
                        [
                            pa.array(doc_ids, mask=null),
                            pa.array(np.full(len(doc_ids), part), pa.int64()),
                            pa.array(first + upto[:-1], pa.int64()),
                            pa.array(lengths, pa.int64()),
                            pa.Array.from_buffers(
                                pa.large_binary(),
                                len(doc_ids),
                                [None, pa.py_buffer((4 * upto).tobytes()), pa.py_buffer(ids.astype("<u4").tobytes())],
                            ).cast(pa.binary()),
                        ],
                        ["doc_id", "part", "start", "n_tokens", "ids"],
                    )
        free_buffers()

    files = read_raw(spark, posixpath.join(path, "tokens")).select("content")
    return files.mapInArrow(run, "doc_id bigint, part bigint, start bigint, n_tokens bigint, ids binary")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """For every document of a token folder its place among all ids and a checksum, from decoding the files."""
    found = read_tokens(spark, path).select(
        "doc_id", "part", "start", "n_tokens", F.crc32("ids").cast("long").alias("ids_crc32")
    )
    found = materialize(found, "token-positions")
    # One row for each file.
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("__ids"))
    before = F.sum("__ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("__before"))
    return found.join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("__before")).alias("start"), "n_tokens", "ids_crc32"
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files in a new folder and describe each one from what was written."""
    path = new_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file(tokenizer_dir), end_id)
    return token_positions(docs.sparkSession, path)
