"""Session helpers: a shared work folder and table loading.

Jobs that store tables (sinks, streaming state, lineage cuts) write below the
folder named by ``spark.checkpoint.dir``, which on a cluster must be shared
storage.  Only a local-mode session without that setting gets a fresh private
folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster needs a shared folder for stored tables"
        )
    root = tempfile.mkdtemp(prefix="cyclesight-")
    spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session's shuffles have."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def kept_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder in which a job keeps what later runs over the same tables use."""
    path = f"{checkpoint_root(spark)}/{name}-{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cycle_readings")


def fleets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fleets")


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cycle_lines")


def scoring_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_runs")


def result_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_docs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` as Parquet in the shared work folder and read it back.

    Used where a result is read by several later stages: they read only the
    columns they need, and the table survives the loss of executors, unlike a
    cached copy.
    """
    path = work_dir(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
