"""Structured Streaming jobs that keep current prices, statements and fiscal-year closes up to date.

Each stream reads landed pull files (in any order, late history included),
and a `foreachBatch` sink reduces the micro-batch by key and writes it to a
merge-on-read log (see `tables`). The stream's checkpoint records which
files were processed, so a stopped stream restarts where it left off; a
replayed micro-batch overwrites its own log partition. No watermark is
used: late rows are never dropped, and no per-key state is held in memory.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from peerframe.operators.asof import close_buckets, closes_from_buckets, price_windows
from peerframe.operators.dimension import Universe
from peerframe.schemas import PRICES, STATEMENTS
from peerframe.sources.statements import CURRENT_COLUMNS, STATEMENT_KEY, latest_per_key, validated
from peerframe.session import materialize
from peerframe.streaming.tables import compact, read_log, write_batch

# Micro-batches between two compactions of a log. Each rewrites the current table once.
COMPACT_EVERY = 50

PRICE_LOG = StructType(
    [
        StructField("ticker", StringType()),
        StructField("trade_date", DateType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("pulled_at", PRICES["pulled_at"].dataType),
        StructField("pull_id", LongType()),
    ]
)
STATEMENT_LOG = StructType(
    [
        StructField("ticker", StringType()),
        StructField("statement", StringType()),
        StructField("period_end", DateType()),
        StructField("line_item", StringType()),
        StructField("value", DoubleType()),
        StructField("pulled_at", STATEMENTS["pulled_at"].dataType),
        StructField("pull_id", LongType()),
    ]
)
QUARANTINE_LOG = StructType(list(STATEMENTS.fields) + [StructField("reason", StringType())])
BUCKET_LOG = StructType(
    [
        StructField("Ticker", StringType()),
        StructField("Year", IntegerType()),
        StructField(
            "p",
            StructType(
                [
                    StructField("trade_date", DateType()),
                    StructField("pulled_at", PRICES["pulled_at"].dataType),
                    StructField("pull_id", LongType()),
                    StructField("close", DoubleType()),
                ]
            ),
        ),
    ]
)


def reduce_prices(rows: DataFrame) -> DataFrame:
    """Current row per (ticker, trade_date), keeping pull_id so reductions can be combined."""
    w = F.max(F.struct("pulled_at", "pull_id", "close", "volume")).alias("w")
    return rows.groupBy("ticker", "trade_date").agg(w).select(
        "ticker", "trade_date", "w.close", "w.volume", "w.pulled_at", "w.pull_id"
    )


def reduce_buckets(rows: DataFrame) -> DataFrame:
    """Latest price per (Ticker, Year) bucket."""
    return rows.groupBy("Ticker", "Year").agg(F.max("p").alias("p"))


def _fold(
    rows: DataFrame, log: str, schema: StructType, reduce: Callable[[DataFrame], DataFrame], batch_id: int, compact_every: int
) -> None:
    """Write a micro-batch's reduced rows to the log, and compact the log after every `compact_every` batches."""
    write_batch(rows, log, batch_id)
    if (batch_id + 1) % compact_every == 0:
        compact(rows.sparkSession, log, schema, reduce, batch_id)


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _read_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source)


# Prices --------------------------------------------------------------------
def start_price_merge(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream that folds price pull files from `source` into the current price log."""
    log = posixpath.join(state_dir, "prices_log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _fold(reduce_prices(batch), log, PRICE_LOG, reduce_prices, batch_id, compact_every)

    stream = _read_stream(spark, source, PRICES, max_files)
    return _start(stream, upsert, posixpath.join(state_dir, "prices_checkpoint"))


def current_price_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current price table as maintained by the stream: ticker, trade_date, close, volume, pulled_at."""
    log = read_log(spark, posixpath.join(state_dir, "prices_log"), PRICE_LOG).drop("batch")
    return reduce_prices(log).drop("pull_id")


# Statements ----------------------------------------------------------------
def start_statement_merge(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream that validates statement pull files, quarantines bad rows and merges the rest.

    The quarantine is an append-only record of bad rows and is not compacted.
    """
    current_log = posixpath.join(state_dir, "statements_log")
    quarantine_log = posixpath.join(state_dir, "quarantine_log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        checked = validated(batch).persist()
        try:
            bad = checked.filter(F.col("reason").isNotNull()).select(*STATEMENTS.fieldNames(), "reason")
            write_batch(bad, quarantine_log, batch_id)
            good = checked.filter(F.col("reason").isNull()).select(
                *STATEMENT_KEY, F.col("number").alias("value"), "pulled_at", "pull_id"
            )
            _fold(latest_per_key(good), current_log, STATEMENT_LOG, latest_per_key, batch_id, compact_every)
        finally:
            checked.unpersist()

    stream = _read_stream(spark, source, STATEMENTS, max_files)
    return _start(stream, upsert, posixpath.join(state_dir, "statements_checkpoint"))


def current_statement_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current statements as maintained by the stream."""
    log = read_log(spark, posixpath.join(state_dir, "statements_log"), STATEMENT_LOG).drop("batch")
    return latest_per_key(log).select(*CURRENT_COLUMNS)


def quarantine_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected statement rows received by the stream, with their reasons."""
    return read_log(spark, posixpath.join(state_dir, "quarantine_log"), QUARANTINE_LOG).drop("batch")


# Fiscal-year closes --------------------------------------------------------
def start_close_merge(
    spark: SparkSession,
    source: str,
    state_dir: str,
    span: DataFrame,
    universe: Universe,
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream that folds price pulls into per-(ticker, fiscal year) latest-price buckets.

    The per-ticker price windows come from the fixed statements; they are
    written once as a table so each micro-batch joins a stored table instead of
    recomputing the statement aggregation.
    """
    windows = materialize(price_windows(span, universe), "price_windows")
    log = posixpath.join(state_dir, "buckets_log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _fold(close_buckets(batch, windows, universe), log, BUCKET_LOG, reduce_buckets, batch_id, compact_every)

    stream = _read_stream(spark, source, PRICES, max_files)
    return _start(stream, upsert, posixpath.join(state_dir, "closes_checkpoint"))


def current_closes(spark: SparkSession, state_dir: str, cutoffs: DataFrame) -> DataFrame:
    """Fiscal-year closes from all price rows the stream has read so far."""
    buckets = read_log(spark, posixpath.join(state_dir, "buckets_log"), BUCKET_LOG).drop("batch")
    return closes_from_buckets(buckets, cutoffs, merge=True)
