"""Standardisation of sensors within (fleet, regime).

A regime window (``Window.partitionBy(regime)``) would send every row of a
regime to one task; with one to six regimes per fleet that is most of the
data.  Instead the statistics are a partial aggregate per (fleet, regime) and
the resulting small table (fleets x regimes rows) is broadcast back.  Rows are
scaled in whole batches, all sensors at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from ..spec import DEFAULT, ZSCORE_EPS, TelemetrySpec
from .broadcasting import maybe_broadcast
from .profile import _unpivot_sensors


def regime_stats(df: DataFrame, group: list[str], sensors, counts: bool = False) -> DataFrame:
    """Wide table: mean, sample stddev, min and max of every sensor per group,
    plus row and non-null counts when ``counts``.  Only what the caller needs
    is aggregated: a narrower aggregate stays within whole-stage code
    generation's field limit."""
    aggs = [F.count(F.lit(1)).alias("_rows")] if counts else []
    for s in sensors:
        aggs += [
            F.avg(s).alias(f"mean__{s}"),
            F.stddev_samp(s).alias(f"stddev__{s}"),
            F.min(s).alias(f"min__{s}"),
            F.max(s).alias(f"max__{s}"),
        ]
        if counts:
            aggs.append(F.count(s).alias(f"non_null__{s}"))
    return df.groupBy(*group).agg(*aggs)


def regime_statistics(df: DataFrame, group: list[str], spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Long table: one row per group and sensor with mean, stddev, constant flag, null count."""
    wide = regime_stats(df, group, spec.sensors, counts=True)
    for s in spec.sensors:
        wide = wide.withColumn(f"constant__{s}", F.col(f"min__{s}") == F.col(f"max__{s}"))
        wide = wide.withColumn(f"null_count__{s}", F.col("_rows") - F.col(f"non_null__{s}"))
    return _unpivot_sensors(
        wide,
        group,
        spec.sensors,
        {"mean": "double", "stddev": "double", "constant": "boolean", "null_count": "long"},
    )


def regime_zscore(
    df: DataFrame,
    group: list[str],
    sensors,
    keep: DataFrame | None = None,
    eps: float = ZSCORE_EPS,
    spec: TelemetrySpec = DEFAULT,
    stats: DataFrame | None = None,
    masked: bool = False,
) -> DataFrame:
    """Replace each sensor by ``(x - mean) / (stddev + eps)`` within its group;
    exactly 0 where the group's min equals its max; null for a null value or
    a null group key.  With ``keep`` (a per-fleet keep-list table) only the
    kept sensors of each fleet are scaled and the others keep raw values, or become
    the constant 0 if ``masked``.
    ``stats``, as ``regime_stats`` gives them, replace those of ``df``'s own rows.
    """
    if stats is None:
        stats = regime_stats(df.where(F.col(group[-1]).isNotNull()), group, sensors)
    facts = [
        F.array(*[F.col(f"mean__{s}") for s in sensors]).alias("mean"),
        F.array(*[F.col(f"stddev__{s}") + F.lit(eps) for s in sensors]).alias("divisor"),
        F.array(*[F.col(f"min__{s}") == F.col(f"max__{s}") for s in sensors]).alias("constant"),
    ]
    facts = _numbered(stats.select(*group, *facts), "_fact")
    out = df.join(maybe_broadcast(facts.select(*group, "_fact")), group, "left")
    if keep is None:
        out, flags = out.withColumn("_flag", F.lit(-1).cast("long")), []
    else:
        flags = _numbered(kept_flags(keep, sensors, spec), "_flag")
        out = out.join(maybe_broadcast(flags.select(spec.fleet, "_flag")), spec.fleet, "left")
        flags = flags.orderBy("_flag").collect()
    numbers = [F.coalesce(c, F.lit(-1)).alias(c) for c in ("_fact", "_flag")]
    scale = _scaling(list(sensors), facts.orderBy("_fact").collect(), flags, keep is None, masked)
    fields = [T.StructField(c, T.DoubleType()) if c in sensors else df.schema[c] for c in df.columns]
    values = [F.col(c).cast("double").alias(c) if c in sensors else F.col(c) for c in df.columns]
    return out.select(*values, *numbers).mapInArrow(scale, T.StructType(fields))


def _numbered(table: DataFrame, name: str) -> DataFrame:
    """The small ``table``, stored with a number for each row."""
    return cut_lineage(table.withColumn(name, F.monotonically_increasing_id()))


def _scaling(sensors: list[str], facts: list, flags: list, every: bool, masked: bool):
    """What scales batches whose rows name their facts and flags by number, -1 standing for none."""
    none = [None] * len(sensors)
    at_facts, at_flags = (np.array([-1, *[r[c] for r in rows]]) for c, rows in (("_fact", facts), ("_flag", flags)))
    mean, divisor = (np.array([none, *[r[c] for r in facts]], dtype=np.float64).T for c in ("mean", "divisor"))
    # A null mean isn't NaN: its sensor has no values to scale by.
    known = np.array([[x is not None for x in row] for row in (none, *[r["mean"] for r in facts])]).T
    constant = np.array([none, *[r["constant"] for r in facts]], dtype=bool).T
    kept = np.array([[every] * len(sensors), *[r["_kept"] for r in flags]], dtype=bool).T

    def scale(batches):
        for batch in batches:
            fact = np.searchsorted(at_facts, batch.column("_fact").to_numpy())
            scaled = kept[:, np.searchsorted(at_flags, batch.column("_flag").to_numpy())]
            columns = [batch.column(s) for s in sensors]
            raw = np.array([pc.fill_null(x, 0.0).to_numpy() for x in columns])
            filled = np.array([x.is_valid().to_numpy(zero_copy_only=False) for x in columns])
            with np.errstate(all="ignore"):
                z = np.where(constant[:, fact], 0.0, (raw - mean[:, fact]) / divisor[:, fact])
            values = np.where(scaled, z, 0.0 if masked else raw)
            missing = np.where(scaled, ~(filled & known[:, fact]), False if masked else ~filled)
            changed = {s: pa.array(values[i], mask=missing[i]) for i, s in enumerate(sensors)}
            names = [c for c in batch.schema.names if c not in ("_fact", "_flag")]
            yield pa.RecordBatch.from_arrays([changed[c] if c in changed else batch.column(c) for c in names], names=names)

    return scale


def kept_flags(keep: DataFrame, sensors, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """Per fleet, ``_kept``: whether each sensor is on its keep-list."""
    return keep.select(spec.fleet, F.array(*[F.array_contains("keep_sensors", s) for s in sensors]).alias("_kept"))


def map_sensors(df: DataFrame, sensors, change: Callable[[Column, Column], Column], columns: list[str]) -> DataFrame:
    """The given columns, with every sensor changed by a function of its value and its position."""
    place = {s: i for i, s in enumerate(sensors)}
    changed = F.transform(F.array(*[F.col(s).cast("double") for s in sensors]), change)
    others = [c for c in columns if c not in place]
    out = df.select(*others, changed.alias("_changed"))
    return out.select(*[F.col("_changed")[place[c]].alias(c) if c in place else c for c in columns])
