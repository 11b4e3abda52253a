"""Stored intermediate tables and table loading for the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclesight.session import read_table, work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared work folder and read it back.

    Cuts the lineage: later stages and retries read the table, which outlives
    any executor.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_stored_order(df: DataFrame) -> DataFrame:
    """The rows of a Parquet table in the order in which they were written.

    Reading alone deals files out by their size.
    """
    return df.orderBy("_metadata.file_name", "_metadata.row_index")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes, which reach Python without being decoded."""
    return F.col(column).cast("binary")
