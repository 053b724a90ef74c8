"""Stored result tables that stay readable: every run writes a version of its own.

The versions of a table are folders beside each other, named by the time of
their run. The newest whole one is current. A run that stops halfway leaves no
whole version, so the one before stays current, and tables that earlier runs
returned can still be read. Nothing is deleted: old versions are the owner's
to remove.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerframe.session import materialize


def new_version(path: str) -> str:
    """An unused folder for the next version of the table at `path`."""
    return posixpath.join(path, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version that was written to its end, or None."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None
    names = sorted((x.getPath().getName() for x in files.listStatus(root) if x.isDirectory()), reverse=True)
    folders = (posixpath.join(path, name) for name in names)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return next((x for x in folders if files.exists(hadoop(posixpath.join(x, "_SUCCESS")))), None)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write df as the next version of the table at `path` and return what was written."""
    version = new_version(path)
    df.write.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at `path`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no whole version of a table in {path}")
    return spark.read.parquet(version)


def upsert_pulls(
    feed: DataFrame,
    source: str,
    path: str,
    prepare: Callable[[DataFrame], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Bring the table at `path` up to the pulls of the feed and return its new version.

    `prepare` turns landed rows into rows of the table, and `reduce` merges
    stored rows with those. Only pulls that the stored version doesn't hold are
    prepared. Beside each version lies a list of its pulls with their numbers
    of rows. If the feed no longer holds one of them as it was, or the table
    came from another `source`, the table is built from all pulls again.
    """
    spark = feed.sparkSession
    key = ["pull_id", "pulled_at", "n", "source"]
    pulls = feed.groupBy("pull_id", "pulled_at").agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(source))
    pulls = materialize(pulls, "pulls")
    last = current_version(spark, path)
    rows = None
    if last:
        known = spark.read.parquet(_pulls_of(last))
        if known.join(pulls, key, "left_anti").isEmpty():
            new = pulls.join(known, key, "left_anti")
            since = new.agg(F.min(F.unix_micros("pulled_at"))).first()[0]
            stored = spark.read.parquet(last)
            if since is None:
                return stored
            # The bound on the time reaches the scan; the join then picks the pulls.
            landed = feed.filter(F.col("pulled_at") >= F.timestamp_micros(F.lit(since)))
            landed = landed.join(new.select("pull_id", "pulled_at"), ["pull_id", "pulled_at"], "left_semi")
            rows = stored.unionByName(prepare(landed.select(*feed.columns)))
    table = reduce(prepare(feed) if rows is None else rows)
    version = new_version(path)
    pulls.write.parquet(_pulls_of(version))
    table.write.parquet(version)
    return spark.read.schema(table.schema).parquet(version)


def _pulls_of(version: str) -> str:
    folder, name = posixpath.split(version)
    return posixpath.join(f"{folder}-pulls", name)
