"""Resumable batch ingestion of statement pulls and incremental refresh of the stored panel."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from peerframe.plans.context import PeerBook
from peerframe.schemas import FINANCIAL_COLUMNS, STATEMENTS
from peerframe.sources.statements import CURRENT_COLUMNS, STATEMENT_KEY, latest_per_key, validated
from peerframe.session import materialize
from peerframe.streaming.merges import QUARANTINE_LOG, STATEMENT_LOG
from peerframe.streaming.tables import read_log, write_batch

COMMITS = StructType([StructField("batch", LongType()), StructField("last_pulled_at", TimestampType()),
                      StructField("last_pull_id", LongType())])


# Whole microseconds: a shortened watermark would let the last pull count as new again.
_STAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).options(**_STAMPS).json(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schema)


PULLS = StructType([StructField("pull_id", LongType())])


def ingest_statements_resumably(
    spark: SparkSession,
    statements: DataFrame,
    state_dir: str,
    period: str = "quarter",
    stop_after: int | None = None,
) -> None:
    """Apply the statement pulls that no earlier run has committed, in batches.

    Each batch holds the new pulls of one period, in time order. It writes its
    quarantined rows, its reduced current rows and its pull ids to its own log
    partitions, then a commit record. Pulls are told apart by their ids, so a
    pull that lands late, in a period already committed, is still applied. An
    interrupted batch has no commit record and its number is used again.
    Readers only see committed batches. `stop_after` stops after that many
    batches, to exercise restarts.
    """
    commits_dir, pulls_dir = posixpath.join(state_dir, "commits"), posixpath.join(state_dir, "pulls_log")
    last_batch = _read_json(spark, commits_dir, COMMITS).agg(F.max("batch")).first()[0] or 0
    known = _committed(spark, state_dir, read_log(spark, pulls_dir, PULLS))
    new = statements.join(known, "pull_id", "left_anti")
    landed = new.groupBy("pull_id").agg(F.date_trunc(period, F.min("pulled_at")).alias("landed"))
    checked = materialize(validated(new).join(landed, "pull_id"), "new_statements")
    # The batch calendar: one row per period with new pulls, bounded by elapsed time, not by data size.
    calendar = [r["landed"] for r in checked.select("landed").distinct().orderBy("landed").collect()]
    for batch, start in enumerate(calendar[:stop_after], last_batch + 1):
        rows = checked.filter(F.col("landed") == F.lit(start))
        bad = rows.filter(F.col("reason").isNotNull()).select(*STATEMENTS.fieldNames(), "reason")
        write_batch(bad, posixpath.join(state_dir, "quarantine_log"), batch)
        good = rows.filter(F.col("reason").isNull()).select(
            *STATEMENT_KEY, F.col("number").alias("value"), "pulled_at", "pull_id"
        )
        write_batch(latest_per_key(good), posixpath.join(state_dir, "statements_log"), batch)
        write_batch(rows.select("pull_id").distinct(), pulls_dir, batch)
        last = rows.agg(F.max(F.struct("pulled_at", "pull_id")).alias("m")).select(
            F.lit(batch).cast("long").alias("batch"),
            F.col("m.pulled_at").alias("last_pulled_at"),
            F.col("m.pull_id").alias("last_pull_id"),
        )
        last.coalesce(1).write.mode("overwrite").options(**_STAMPS).json(posixpath.join(commits_dir, f"batch={batch}"))


def _committed(spark: SparkSession, state_dir: str, log: DataFrame) -> DataFrame:
    commits = _read_json(spark, posixpath.join(state_dir, "commits"), COMMITS).select("batch")
    return log.join(F.broadcast(commits), "batch", "left_semi").drop("batch")


def resumed_current_statements(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current statements table of committed batches."""
    log = read_log(spark, posixpath.join(state_dir, "statements_log"), STATEMENT_LOG)
    return latest_per_key(_committed(spark, state_dir, log)).select(*CURRENT_COLUMNS)


def resumed_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantine table of committed batches."""
    log = read_log(spark, posixpath.join(state_dir, "quarantine_log"), QUARANTINE_LOG)
    return _committed(spark, state_dir, log)


# Incremental panel refresh ---------------------------------------------------
REFRESHES = StructType([StructField("version", LongType()), StructField("watermark", TimestampType())])


def _last_refresh(spark: SparkSession, state_dir: str):
    log = _read_json(spark, posixpath.join(state_dir, "refreshes"), REFRESHES)
    rows = log.orderBy(F.col("version").desc()).limit(1).collect()
    return (rows[0]["version"], rows[0]["watermark"]) if rows else (0, None)


def stored_panel(spark: SparkSession, state_dir: str, schema: StructType | None = None) -> DataFrame:
    """The panel as stored by the last refresh."""
    version, _ = _last_refresh(spark, state_dir)
    if version == 0:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(posixpath.join(state_dir, "panel", f"v={version}"))


def refresh_panel(
    spark: SparkSession,
    firms: DataFrame,
    statements: DataFrame,
    prices: DataFrame,
    state_dir: str,
    upto,
) -> None:
    """Bring the stored panel up to the input pulled at or before `upto`.

    Tickers with statement or price rows pulled after the last refresh's
    watermark are touched; their panel rows are recomputed from all their
    input so far and replace their stored rows, while other tickers' rows
    are carried over unchanged. The new panel is written as a new version
    and only then recorded, so an interrupted refresh leaves the previous
    version in force. An `upto` at or before the watermark changes nothing, so
    a job that is run again never moves the panel back.
    """
    version, watermark = _last_refresh(spark, state_dir)
    upto_lit = F.lit(upto).cast("timestamp")
    if watermark is not None and spark.range(1).select(upto_lit <= F.lit(watermark)).first()[0]:
        return

    def since(df: DataFrame) -> DataFrame:
        newer = df.filter(F.col("pulled_at") <= upto_lit)
        return newer if watermark is None else newer.filter(F.col("pulled_at") > F.lit(watermark))

    touched = (
        since(statements).select("ticker").unionByName(since(prices).select("ticker")).distinct()
    )
    touched = materialize(touched, "touched_tickers")

    def so_far(df: DataFrame) -> DataFrame:
        return df.filter(F.col("pulled_at") <= upto_lit).join(touched, "ticker", "left_semi")

    book = PeerBook.from_frames(spark, firms=firms, statements=so_far(statements), prices=so_far(prices))
    fresh = book.panel
    touched_t = touched.select(F.col("ticker").alias("Ticker"))
    if version == 0:
        merged = fresh
    else:
        kept = stored_panel(spark, state_dir).join(touched_t, "Ticker", "left_anti")
        merged = kept.unionByName(fresh)
    new_version = version + 1
    merged.select(*FINANCIAL_COLUMNS).write.mode("overwrite").parquet(
        posixpath.join(state_dir, "panel", f"v={new_version}")
    )
    record = spark.createDataFrame([(new_version, upto)], REFRESHES)
    record.coalesce(1).write.mode("append").options(**_STAMPS).json(posixpath.join(state_dir, "refreshes"))


def refresh_points(statements: DataFrame, prices: DataFrame, period: str = "year") -> list:
    """Ends of the periods in which pulls landed, oldest first: one refresh after each period's pulls."""
    stamps = statements.select("pulled_at").unionByName(prices.select("pulled_at"))
    per = stamps.groupBy(F.date_trunc(period, "pulled_at").alias("p")).agg(F.max("pulled_at").alias("end"))
    return [r["end"] for r in per.orderBy("p").collect()]
