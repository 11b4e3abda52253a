"""Preparation of raw telemetry for the detectors, every fleet at once.

labels -> informative sensors -> operating regimes -> z-scores -> keys.

Each fleet gets its own kept sensors, its own k from the fleet catalog, its
own regime centres and statistics, but the work is one plan over all fleets:
per-fleet facts live in small tables (one row per fleet or per fleet and
regime) that are broadcast to the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..functions.columns import row_hash_bucket, row_key, series_bucket
from ..operators.labels import horizon_label
from ..operators.profile import informative_sensors
from ..operators.regimes import assign_regimes, fit_regimes, regime_counts
from ..operators.scaling import regime_stats, regime_zscore
from ..session import cut_lineage
from ..spec import BUCKETS, DEFAULT, HORIZON, SEED, TelemetrySpec

PREPARED_EXTRA = ("max_cycle", "RUL", "label", "cond", "row_id", "rand_part", "eng_part")


@dataclass
class Prepared:
    rows: DataFrame  # telemetry plus max_cycle, RUL, label, cond, row_id, rand_part, eng_part
    # The same rows with each fleet's other sensors replaced by the constant 0.  A constant feature is
    # never chosen for a split, so a forest over all sensors equals one over the kept ones; this lets
    # fleets with different kept sensors share one plan.
    masked: DataFrame
    keep: DataFrame  # fleet, keep_sensors (schema order)
    centres: DataFrame  # fleet, cond, settings, rows
    stats: DataFrame  # what ``regime_stats`` gives per fleet and cond


def add_keys(df: DataFrame, buckets: int = BUCKETS, seed: int = SEED, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    return (
        df.withColumn("row_id", row_key(spec.unit, spec.cycle))
        .withColumn("rand_part", row_hash_bucket("row_id", buckets, seed))
        .withColumn("eng_part", series_bucket(spec.unit, buckets))
    )


def prepare_telemetry(
    readings: DataFrame,
    fleets: DataFrame,
    horizon: int = HORIZON,
    buckets: int = BUCKETS,
    seed: int = SEED,
    spec: TelemetrySpec = DEFAULT,
) -> Prepared:
    counts = regime_counts(fleets, spec)
    group = [spec.fleet, "cond"]
    # Fitted once: the rows and every later reader take the stored centres, sensors and statistics.
    keep = cut_lineage(informative_sensors(readings, spec))
    centres = cut_lineage(fit_regimes(readings, counts, spec, seed))
    placed = assign_regimes(readings, centres, counts, spec)
    # Rows without a regime form a group that no row is scaled by: leaving them out first would place all rows twice.
    stats = cut_lineage(regime_stats(placed, group, spec.sensors))
    rows = add_keys(horizon_label(placed, horizon, spec), buckets, seed, spec).select(*spec.columns, *PREPARED_EXTRA)
    scaled, masked = (regime_zscore(rows, group, spec.sensors, keep, spec=spec, stats=stats, masked=m) for m in (False, True))
    return Prepared(scaled, masked, keep, centres, stats)
