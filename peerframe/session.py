"""Session settings the jobs read: shared state folder and broadcast limits."""

from __future__ import annotations

import atexit
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a dimension may have for the jobs to broadcast it.
BROADCAST_ROWS_CONF = "peerframe.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_row_limit(spark: SparkSession) -> int:
    """Row limit under which a dimension with a proven row count is broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the session names none (a local session), a folder under the SQL
    warehouse is used and registered as the checkpoint directory, so that
    `DataFrame.checkpoint()` works as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse, "_peerframe_checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_state_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a stateful job, under the shared checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "peerframe-state", job, uuid.uuid4().hex)


# Intermediate tables written by this process, deleted when it ends.
_MADE: list[str] = []


def delete_intermediate_tables() -> None:
    """Delete the intermediate tables that this process has written, if its session still runs.

    DataFrames that jobs have returned read these tables, so call it only
    once their results are no longer needed; it runs by itself at exit.
    """
    spark = SparkSession.getActiveSession()
    if spark is None or spark.sparkContext._jsc is None:
        return
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while _MADE:
        path = hadoop(_MADE.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


atexit.register(delete_intermediate_tables)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write df once as a Parquet table under the shared checkpoint root and read it back.

    Cuts the lineage like a checkpoint, but computes the plan only once (an
    eager RDD checkpoint runs it twice unless cached), and the read-back
    keeps column pruning and filter push-down. The table is deleted when the
    process ends.
    """
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "peerframe-tables", f"{name}-{uuid.uuid4().hex}")
    _MADE.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
