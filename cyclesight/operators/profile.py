"""Sensor profiles and summaries: one-pass aggregations.

Every statistic here is a partial (map-side) aggregate, so a fleet holding a
large share of the rows is combined on every executor before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import row_hash_bucket, row_key, series_bucket
from ..spec import BUCKETS, DEFAULT, MIN_STDDEV, TelemetrySpec


def _unpivot_sensors(wide: DataFrame, keys: list[str], sensors, fields: dict[str, str]) -> DataFrame:
    """Turn ``<field>__<sensor>`` columns into one row per sensor."""
    structs = [
        F.struct(F.lit(s).alias("sensor"), *[F.col(f"{f}__{s}").alias(f) for f in fields])
        for s in sensors
    ]
    out = wide.select(*keys, F.explode(F.array(*structs)).alias("_p")).select(*keys, "_p.*")
    return out.select(*keys, "sensor", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def sensor_profile(df: DataFrame, spec: TelemetrySpec = DEFAULT, by: tuple[str, ...] | None = None) -> DataFrame:
    """Sample stddev and non-null count of every sensor, per fleet, in one pass."""
    keys = list(by if by is not None else (spec.fleet,))
    aggs = []
    for s in spec.sensors:
        aggs += [F.stddev_samp(s).alias(f"stddev__{s}"), F.count(s).alias(f"non_null__{s}")]
    wide = df.groupBy(*keys).agg(*aggs)
    return _unpivot_sensors(wide, keys, spec.sensors, {"stddev": "double", "non_null": "long"})


def informative(stddev: Column, cutoff: float = MIN_STDDEV) -> Column:
    """A sensor carries signal when its stddev is defined, finite and above the cutoff."""
    return stddev.isNotNull() & ~F.isnan(stddev) & (stddev > F.lit(cutoff))


def informative_sensors(
    df: DataFrame, spec: TelemetrySpec = DEFAULT, by: tuple[str, ...] | None = None, cutoff: float = MIN_STDDEV
) -> DataFrame:
    """Per group (default: per fleet) the kept sensors, in schema order."""
    keys = list(by if by is not None else (spec.fleet,))
    wide = df.groupBy(*keys).agg(*[F.stddev_samp(s).alias(s) for s in spec.sensors])
    picks = F.array(*[F.when(informative(F.col(s), cutoff), F.lit(s)) for s in spec.sensors])
    return wide.select(*keys, F.filter(picks, lambda x: x.isNotNull()).alias("keep_sensors"))


def pooled_informative_sensors(df: DataFrame, spec: TelemetrySpec = DEFAULT, cutoff: float = MIN_STDDEV) -> DataFrame:
    """The kept sensors over all rows pooled together (one row)."""
    return informative_sensors(df, spec, by=(), cutoff=cutoff)


def keep_mask(keep: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """One boolean column ``keep__<sensor>`` per sensor from a keep-list table."""
    return keep.select(
        *[c for c in keep.columns if c != "keep_sensors"],
        *[F.array_contains("keep_sensors", s).alias(f"keep__{s}") for s in spec.sensors],
    )


def feature_catalog(keep: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Ordered window-feature names per fleet: kept sensors, then for each
    kept sensor its rolling mean, rolling deviation and lag delta."""
    names = F.concat(
        F.col("keep_sensors"),
        F.flatten(
            F.transform(
                "keep_sensors",
                lambda c: F.array(F.concat(c, F.lit("_rm")), F.concat(c, F.lit("_rs")), F.concat(c, F.lit("_dl"))),
            )
        ),
    )
    return keep.select(spec.fleet, F.posexplode(names).alias("_pos", "feature")).select(
        spec.fleet, (F.col("_pos") + 1).cast("int").alias("position"), "feature"
    )


def fleet_summary(df: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Units and rows per fleet plus a total row (fleet null) whose unit count
    adds the fleets' counts, i.e. counts (fleet, unit) pairs.

    Rows are first reduced to one row per series, so the distinct count never
    holds a fleet's rows in one task.
    """
    per_unit = df.groupBy(spec.fleet, spec.unit).agg(F.count(F.lit(1)).alias("_n"))
    return per_unit.rollup(spec.fleet).agg(
        F.count(F.lit(1)).cast("long").alias("units"), F.sum("_n").cast("long").alias("rows")
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("count"))


def anomaly_rate(labelled: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    return labelled.groupBy(spec.fleet).agg(
        F.avg("label").cast("double").alias("anomaly_rate"), F.count(F.lit(1)).cast("long").alias("n")
    )


def bucket_balance(df: DataFrame, buckets: int = BUCKETS, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Rows and distinct units per model group under both bucket schemes.

    Reduced first to one row per (fleet, unit, scheme, bucket) so the
    distinct unit count is a plain count of a small table.
    """
    rid = row_key(spec.unit, spec.cycle)
    tagged = df.select(
        spec.fleet,
        spec.unit,
        F.explode(
            F.array(
                F.struct(F.lit("row_hash").alias("scheme"), row_hash_bucket(rid, buckets).alias("bucket")),
                F.struct(F.lit("unit").alias("scheme"), series_bucket(spec.unit, buckets).alias("bucket")),
            )
        ).alias("_g"),
    ).select(spec.fleet, spec.unit, "_g.scheme", "_g.bucket")
    per_unit = tagged.groupBy(spec.fleet, "scheme", "bucket", spec.unit).agg(F.count(F.lit(1)).alias("_n"))
    return per_unit.groupBy(spec.fleet, "scheme", "bucket").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("units")
    )
