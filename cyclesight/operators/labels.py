"""Remaining-life labels.

A unit's last recorded cycle is its failure.  ``RUL`` counts the cycles left
until it and ``label`` marks the cycles within the failure horizon.  Both need
the series' largest cycle.  It is a partial aggregate per series joined back
to the rows, not a window: when the per-series table is small, adaptive
execution broadcasts it and the rows are never shuffled; when it is large,
the join is a sort-merge join whose skewed partitions (a series with a huge
number of rows) adaptive execution splits across tasks, which a window over
the series could not do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..spec import DEFAULT, HORIZON, TelemetrySpec


def series_lifetime(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Add ``max_cycle``: the largest cycle of the row's series."""
    # Stored, so that its size is known before the rows are shuffled for the join.
    last = cut_lineage(df.groupBy(*spec.series).agg(F.max(spec.cycle).cast("long").alias("max_cycle")))
    return df.join(last, list(spec.series), "left").select(*df.columns, "max_cycle")


def remaining_life(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Add ``max_cycle`` and ``RUL = max_cycle - cycle`` (0 on the last cycle)."""
    if "max_cycle" not in df.columns:
        df = series_lifetime(df, spec)
    return df.withColumn("RUL", (F.col("max_cycle") - F.col(spec.cycle)).cast("long"))


def horizon_label(df: DataFrame, horizon: int = HORIZON, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Add ``label = 1`` when ``RUL <= horizon`` (inclusive), else 0."""
    if "RUL" not in df.columns:
        df = remaining_life(df, spec)
    return df.withColumn("label", (F.col("RUL") <= F.lit(horizon)).cast("int"))


def unit_summary(df: DataFrame, horizon: int = HORIZON, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """One row per series: first and last cycle, readings and degraded readings.

    Computed by aggregation alone: positives are rows whose cycle is at
    least ``last - horizon``, which needs the last cycle first, so the rows
    are first reduced to (series, cycle, count) and only that small table is
    grouped again.
    """
    per_cycle = df.groupBy(*spec.series, spec.cycle).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*spec.series)
    per_cycle = per_cycle.withColumn("_last", F.max(spec.cycle).over(w))
    return per_cycle.groupBy(*spec.series).agg(
        F.min(spec.cycle).cast("long").alias("first_cycle"),
        F.max(spec.cycle).cast("long").alias("last_cycle"),
        F.sum("_n").cast("long").alias("rows"),
        F.sum(F.when(F.col("_last") - F.col(spec.cycle) <= horizon, F.col("_n")).otherwise(0))
        .cast("long")
        .alias("positives"),
    )
