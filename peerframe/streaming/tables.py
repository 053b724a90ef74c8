"""Merge-on-read tables kept as logs of per-batch reductions.

Each micro-batch is reduced to at most one row per key and written to its
own `batch=<id>` partition of a log with partition overwrite, so a replayed
batch replaces its own earlier attempt instead of duplicating it. Reading
the table reduces the log again by key. Because the reduction is a maximum,
the result equals one reduction over every row ever received.

Now and then a log is compacted: the reduction of everything up to some batch
is written beside it as a base, and readers take the newest base and the
batches after it. Nothing is deleted, so running readers are not disturbed;
partitions below the newest base may be expired by the storage's own rules.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) one batch's rows into the log."""
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(log_dir)
    )


def _read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    with_batch = StructType(list(schema.fields) + [StructField("batch", LongType())])
    try:
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], with_batch)


def read_log(spark: SparkSession, log_dir: str, schema: StructType) -> DataFrame:
    """All rows of a log that still count, with their `batch` id (empty when nothing was written yet)."""
    rows = _read_partitions(spark, log_dir, schema)
    marks = _read_partitions(spark, f"{log_dir}_compacted", StructType())
    newest = marks.agg(F.max("batch")).first()[0]
    if newest is None:
        return rows
    base = _read_partitions(spark, f"{log_dir}_base", schema)
    return base.filter(F.col("batch") == newest).unionByName(rows.filter(F.col("batch") > newest))


def compact(
    spark: SparkSession, log_dir: str, schema: StructType, reduce: Callable[[DataFrame], DataFrame], batch_id: int
) -> None:
    """Write the reduction of all batches up to `batch_id`, the last one written, as the log's new base.

    The base counts only once its mark is written, so a compaction that stops
    halfway changes nothing, and the batch's replay does it again.
    """
    if not _is_compacted(spark, log_dir, batch_id):
        write_batch(reduce(read_log(spark, log_dir, schema).drop("batch")), f"{log_dir}_base", batch_id)
        write_batch(spark.range(1), f"{log_dir}_compacted", batch_id)


def _is_compacted(spark: SparkSession, log_dir: str, batch_id: int) -> bool:
    """Whether there is a base of this batch, which a new one must not read and overwrite at once."""
    marks = _read_partitions(spark, f"{log_dir}_compacted", StructType())
    return not marks.filter(F.col("batch") >= batch_id).isEmpty()


def stream_source(data_dir: str, name: str) -> str:
    """A streaming source path for one landed feed file of a data folder (a glob naming that file)."""
    return posixpath.join(data_dir, f"{name}.parque[t]")
