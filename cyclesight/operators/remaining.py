"""Forecast of the cycles that running units have left, learned from units that ran to failure.

The logarithm of the remaining life is fitted as a linear function of the smoothed sensors, per
fleet. It weighs errors near failure most, where units wear fast and a forecast matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import DEFAULT, TelemetrySpec
from .broadcasting import maybe_broadcast
from .covariance import fit_covariances

#: Scaled sensors count as at most this far from their mean.
LIMIT = 5.0


def _limited(points: DataFrame, spec: TelemetrySpec) -> DataFrame:
    return points.withColumns({s: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.col(s))) for s in spec.sensors})


def fit_remaining_life(points: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """One row per fleet: ``_at`` (sensor means), ``_slopes``, ``_level`` and ``_longest`` (both logarithms of a life).

    ``points`` come from ``course_points``; a unit's last cycle is its failure.
    """
    fleet, sensors = spec.fleet, list(spec.sensors)
    last = points.groupBy(*spec.series).agg(F.max(spec.cycle).alias("_last"))
    lives = _limited(points, spec).join(last, list(spec.series)).select(fleet, *sensors, F.log1p(F.col("_last") - F.col(spec.cycle)).alias("_life"))
    longest = lives.groupBy(fleet).agg(F.max("_life").alias("_longest"))
    joint = fit_covariances(lives, fleet, [*sensors, "_life"])
    # The last row of the whitening is the life's deviation from its best linear forecast, up to a factor.
    residual, n = F.element_at("_whitening", -1), len(sensors)
    slopes = F.transform(F.slice(residual, 1, n), lambda w: -w / F.element_at(residual, -1))
    return joint.join(longest, fleet).select(
        fleet, F.slice("_mean", 1, n).alias("_at"), slopes.alias("_slopes"), F.element_at("_mean", -1).alias("_level"), "_longest"
    )


def forecast_remaining_life(points: DataFrame, fitted: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    """One row per unit of a fitted fleet: ``last_cycle`` and ``forecast``, the cycles expected after it.

    A forecast is at least 0 and at most the longest life that a stored unit had left.
    """
    sensors = F.array(*spec.sensors)
    latest = _limited(points, spec).groupBy(*spec.series).agg(F.max(spec.cycle).alias("last_cycle"), F.max_by(sensors, spec.cycle).alias("_now"))
    terms = F.zip_with(F.zip_with("_now", "_at", lambda x, m: x - m), "_slopes", lambda d, b: d * b)
    life = F.aggregate(terms, F.col("_level"), lambda total, term: total + term)
    known = latest.join(maybe_broadcast(fitted), spec.fleet)
    return known.select(*spec.series, "last_cycle", F.expm1(F.greatest(F.lit(0.0), F.least(life, F.col("_longest")))).alias("forecast"))
