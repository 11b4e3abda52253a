"""Validation of typed telemetry: repeats, conflicting keys, gaps.

Everything is derived from one reduction of the rows to their distinct
values with a copy count.  That reduction is a partial aggregate, so exact
repeats are merged on each executor before any shuffle, and every later step
works on the (smaller) distinct rows, keys or units.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_finite
from ..spec import DEFAULT, HORIZON, TelemetrySpec


def distinct_rows(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """One row per distinct row (null equals null, NaN equals NaN) with ``copies``."""
    return df.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Drop exact repeats, keeping one copy of each distinct row.  Rows that
    share a key but differ in any value are all kept."""
    return df.select(*spec.columns).dropDuplicates()


def key_versions(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Per cycle key: ``versions`` (distinct rows) and ``copies`` (all rows)."""
    keys = [spec.fleet, spec.unit, spec.cycle]
    return (
        distinct_rows(df, spec)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias("versions"), F.sum("copies").cast("long").alias("copies"))
    )


def conflicting_readings(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Cycle keys delivered two or more times with different values."""
    return key_versions(df, spec).where(F.col("versions") >= 2)


def cycle_gaps(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Per series: first and last cycle, distinct cycles and missing cycles."""
    per_cycle = df.select(*spec.series, spec.cycle).distinct()
    units = per_cycle.groupBy(*spec.series).agg(
        F.min(spec.cycle).cast("long").alias("first_cycle"),
        F.max(spec.cycle).cast("long").alias("last_cycle"),
        F.count(F.lit(1)).cast("long").alias("distinct_cycles"),
    )
    return units.withColumn(
        "missing_cycles", F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("distinct_cycles")
    )


def cycle_gap_report(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Series whose cycle counter has holes."""
    return cycle_gaps(df, spec).where(F.col("missing_cycles") > 0)


def _count_true(conds) -> F.Column:
    return reduce(lambda a, b: a + b, [F.when(c, 1).otherwise(0) for c in conds])


def telemetry_quality_report(df: DataFrame, horizon: int = HORIZON, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """One row of data-quality counts per fleet."""
    rows = distinct_rows(df, spec)
    null_setting = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.settings])
    null_cells = _count_true([F.col(s).isNull() for s in spec.sensors])
    nonfinite_cells = _count_true([F.col(s).isNotNull() & ~is_finite(s) for s in spec.sensors])
    keys = rows.groupBy(spec.fleet, spec.unit, spec.cycle).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").alias("copies"),
        F.sum(F.when(null_setting, F.col("copies")).otherwise(0)).alias("null_setting_rows"),
        F.sum(null_cells * F.col("copies")).alias("null_sensor_cells"),
        F.sum(nonfinite_cells * F.col("copies")).alias("nonfinite_sensor_cells"),
    )
    units = keys.groupBy(spec.fleet, spec.unit).agg(
        F.sum("copies").alias("rows"),
        F.sum("versions").alias("distinct_rows"),
        F.sum(F.when(F.col("copies") > 1, 1).otherwise(0)).alias("repeated_keys"),
        F.sum(F.when(F.col("versions") >= 2, 1).otherwise(0)).alias("conflicting_keys"),
        F.sum("null_setting_rows").alias("null_setting_rows"),
        F.sum("null_sensor_cells").alias("null_sensor_cells"),
        F.sum("nonfinite_sensor_cells").alias("nonfinite_sensor_cells"),
        F.min(spec.cycle).alias("_first"),
        F.max(spec.cycle).alias("_last"),
        F.count(F.lit(1)).alias("_cycles"),
    )
    return units.groupBy(spec.fleet).agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("units"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("repeat_rows"),
        F.sum("repeated_keys").cast("long").alias("repeated_keys"),
        F.sum("conflicting_keys").cast("long").alias("conflicting_keys"),
        F.sum("null_setting_rows").cast("long").alias("null_setting_rows"),
        F.sum("null_sensor_cells").cast("long").alias("null_sensor_cells"),
        F.sum("nonfinite_sensor_cells").cast("long").alias("nonfinite_sensor_cells"),
        F.sum(F.when(F.col("_cycles") < F.col("_last") - F.col("_first") + 1, 1).otherwise(0))
        .cast("long")
        .alias("gap_units"),
        F.sum(F.when(F.col("_last") <= horizon, 1).otherwise(0)).cast("long").alias("short_units"),
    )
