"""Partitioned Parquet store of typed telemetry, one folder per fleet.

Writes use dynamic partition overwrite: rewriting a fleet replaces only that
fleet's folder and leaves every other fleet untouched, and writing the same
rows again leaves the same stored content, so a re-run after a failure is
safe.  Rows are rebalanced by fleet before the write, so the number of files
follows the data and a large fleet is written by several tasks.  Reads of one
fleet filter on the partition column, which Spark turns into partition
pruning: only that fleet's folder is listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import DEFAULT, TelemetrySpec


def write_by_fleet(df: DataFrame, path: str, spec: TelemetrySpec = DEFAULT, mode: str = "overwrite") -> None:
    """Store ``df`` partitioned by fleet; ``overwrite`` replaces only the fleets present."""
    (
        df.hint("rebalance", F.col(spec.fleet))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(spec.fleet)
        .parquet(path)
    )


def replace_fleets(df: DataFrame, delivered: DataFrame, path: str, spec: TelemetrySpec = DEFAULT) -> None:
    """Store ``df`` and replace every fleet of ``delivered``.

    A delivered fleet without rows gets one row of nulls, so that its earlier
    copy goes too; ``read_delivered`` leaves such rows out.
    """
    fleets = delivered.select(spec.fleet).distinct()
    without_rows = fleets.join(df.select(spec.fleet).distinct(), spec.fleet, "left_anti")
    write_by_fleet(df.unionByName(without_rows, allowMissingColumns=True), path, spec)


def read_delivered(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of a store that ``replace_fleets`` keeps."""
    return spark.read.schema(schema).parquet(path).where(F.col("line_no").isNotNull())


def _reader(spark: SparkSession, schema):
    # An explicit schema keeps the fleet column a string even when a fleet
    # code looks like a number (partition type inference is skipped).
    return spark.read.schema(schema) if schema is not None else spark.read


def read_store(spark: SparkSession, path: str, columns: list[str] | None = None, schema=None) -> DataFrame:
    """The whole store, with the fleet column restored as a column."""
    df = _reader(spark, schema).parquet(path)
    return df.select(*columns) if columns else df


def read_fleet(spark: SparkSession, path: str, fleet: str, columns: list[str] | None = None,
               spec: TelemetrySpec = DEFAULT, schema=None) -> DataFrame:
    """One fleet's rows; the partition filter prunes every other folder."""
    df = _reader(spark, schema).parquet(path).where(F.col(spec.fleet) == F.lit(fleet))
    return df.select(*columns) if columns else df
