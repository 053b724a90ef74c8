"""Reading the corpus tables, and raw files written and read by Spark on any file system."""

from __future__ import annotations

import ctypes
import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerframe.session import checkpoint_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path on the storage that the driver and all executors share."""
    return posixpath.join(checkpoint_root(spark), "peerframe-files", f"{name}-{uuid.uuid4().hex}")


def write_raw(blobs: DataFrame, path: str, end: bytes, file_rows: int = 0) -> None:
    """Write the rows of the one binary column as plain files, each followed by the bytes `end`.

    Rows keep their order. A partition is one file, or with `file_rows` goes on
    in a new file after so many rows: files are read back whole, so their size
    has to be bounded however large the partitions are. Spark's text writer
    copies a string's bytes as they are, which serves any bytes on any file system.
    """
    blobs.select(F.col(blobs.columns[0]).cast("string").alias("value")).write.option(
        "encoding", "ISO-8859-1"
    ).option("lineSep", end.decode("latin-1")).option("maxRecordsPerFile", file_rows).text(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder: path, length, content."""
    return spark.read.format("binaryFile").load(path).select("path", "length", "content")


def free_buffers() -> None:
    """Give back memory that a task has freed; called at its end, so that idle worker processes stay small.

    Arrow and the C library else keep it for later use.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def broadcast_ids(rows: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Hint a broadcast of a narrow table of ids if it has at most `most` rows; a larger one is shuffled."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
