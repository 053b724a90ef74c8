"""Token counts of documents in flat token files that have no index.

A flat file is nothing but token ids, each document followed by an
end-of-document id. Files are cut into blocks; every block searches its own
separators, and a running sum over the blocks joins the documents that cross
their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from peerframe.llm.storage import free_buffers, read_raw, write_raw
from peerframe.llm.tokenizing import piece_tokenizer

# Outside the vocabulary, so that no text can spell it.
END_OF_DOCUMENT = 0xFFFF
BLOCK_IDS = 1 << 20
# Each row written holds the documents of about a megabyte of text, or one longer document.
FILE_ROWS = 16


def write_flat(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_OF_DOCUMENT, file_rows: int = FILE_ROWS
) -> None:
    """Write the texts' ids as flat files of two-byte little-endian numbers, a null text as an empty document.

    The end id must lie outside the vocabulary, so that it only ends documents.
    A file ends after the documents of about `file_rows` megabytes of text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_file)
        if end_id < tokenizer.tokenizer.get_vocab_size():
            raise ValueError(f"the vocabulary has id {end_id}, which is to end documents")
        for batch in batches:
            for _, ids, at in tokenizer.encode(batch.column(0)):
                # The last document's end is written after the row.
                ids = np.insert(ids, at[1:-1], end_id)
                yield pa.record_batch([pa.array([ids.astype("<u2").tobytes()], pa.binary())], ["ids"])
        tokenizer.forget()
        free_buffers()

    write_raw(docs.select("text").mapInArrow(run, "ids binary"), path, end_id.to_bytes(2, "little"), file_rows)


def count_tokens(spark: SparkSession, path: str, end_id: int = END_OF_DOCUMENT, block_ids: int = BLOCK_IDS) -> DataFrame:
    """For each document of flat files: file, document (its number in the file), start and n_tokens.

    `start` is the position of its first id in the file; n_tokens leaves out
    the end id. Ids after the last separator are a document without an end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.frombuffer(content.as_buffer(), "<u2")
                for at in range(0, len(ids), block_ids):
                    ends = np.flatnonzero(ids[at : at + block_ids] == end_id) + at
                    if at + block_ids >= len(ids) and ids[-1] != end_id:
                        ends = np.append(ends, len(ids))
                    columns = [pa.array([file.as_py()]), pa.array([at // block_ids]), pa.array([ends], pa.list_(pa.int64()))]
                    yield pa.record_batch(columns, ["file", "block", "ends"])

    name = F.element_at(F.split("path", "/"), -1)
    blocks = read_raw(spark, path).select(name.alias("file"), "content")
    blocks = blocks.mapInArrow(run, "file string, block long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # What the blocks before hand on: how many documents ended in them, and where the last one did.
    carried = blocks.withColumns(
        {
            "documents": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
            "last": F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1).cast("long")),
        }
    )
    starts = F.transform(F.concat(F.array("last"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))), lambda e: e + 1)
    found = carried.where(F.size("ends") > 0).select("file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), "ends")))
    return found.select(
        "file",
        (F.col("documents") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.ends") - F.col("col.start")).alias("n_tokens"),
    )
