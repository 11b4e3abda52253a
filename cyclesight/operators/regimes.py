"""Operating regimes: k-means on the three operating settings, per fleet.

Readings are first reduced to their distinct setting tuples with a weight; the
k-means objective over these equals the one over the rows.  Starting centres
come from a bounded sample of each fleet's tuples (weighted k-means++ with
restarts).  Lloyd steps then run over all tuples of all fleets at once, each one
a Spark aggregate, until no centre moves.  No task holds a whole fleet.
Centres are numbered in ascending lexicographic order of their coordinates,
and rows are assigned to the nearest centre by a JVM-side expression
against the broadcast centre table (one row per fleet and regime).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import uniform_hash
from ..session import cut_lineage
from ..spec import DEFAULT, SEED, TelemetrySpec
from .broadcasting import maybe_broadcast

RESTARTS = 8
#: Distinct setting tuples per fleet, on average, from which the starting centres are chosen.
START_POINTS = 2000


def regime_counts(fleets: DataFrame, spec: TelemetrySpec = DEFAULT) -> DataFrame:
    return fleets.select(F.col("fleet_code").alias(spec.fleet), F.col("regime_count").cast("int").alias("k"))


def _weighted_kmeans(P: np.ndarray, w: np.ndarray, k: int, seed: int):
    """Best of ``RESTARTS`` weighted k-means++ runs; returns (centres, inertia)."""
    rng = np.random.default_rng(seed)
    best, best_cost = None, np.inf
    n = len(P)
    for _ in range(RESTARTS):
        centres = [P[rng.choice(n, p=w / w.sum())]]
        for _ in range(1, k):
            d2 = np.min(((P[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1) * w
            total = d2.sum()
            centres.append(P[rng.choice(n, p=d2 / total)] if total > 0 else P[rng.choice(n)])
        C, last = np.array(centres, dtype=np.float64), np.inf
        while True:
            a = np.argmin(((P[:, None, :] - C[None]) ** 2).sum(-1), axis=1)
            mass = np.bincount(a, weights=w, minlength=k)
            sums = np.stack([np.bincount(a, weights=w * P[:, j], minlength=k) for j in range(P.shape[1])], axis=1)
            newC = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-300)[:, None], C)
            cost = float((np.min(((P[:, None, :] - newC[None]) ** 2).sum(-1), axis=1) * w).sum())
            if np.array_equal(newC, C) or cost >= last:
                break
            C, last = newC, cost
        if cost < best_cost - 1e-12:
            best, best_cost = C, cost
    return best, best_cost


def _start_points(points: DataFrame, spec: TelemetrySpec, seed: int) -> DataFrame:
    """About ``START_POINTS`` tuples of each fleet (all of a smaller one): those whose hash falls
    below the fleet's rate. Every task picks its own, so none sorts or holds a fleet."""
    rates = points.groupBy(spec.fleet).agg((F.lit(START_POINTS) / F.count(F.lit(1))).alias("_rate"))
    drawn = points.withColumn("_draw", uniform_hash(*spec.settings, seed=seed)).join(maybe_broadcast(rates), spec.fleet)
    return drawn.where(F.col("_draw") < F.col("_rate")).drop("_rate")


def _starting_centres(points: DataFrame, counts: DataFrame, spec: TelemetrySpec, seed: int) -> DataFrame:
    """``fleet, cond, <settings>``: k-means centres of a sample of each fleet's tuples."""
    s = list(spec.settings)
    sample = _start_points(points, spec, seed)
    sample = sample.join(maybe_broadcast(counts), spec.fleet, "left").withColumn("k", F.coalesce("k", F.lit(1)))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_draw", *s])
        P = pdf[s].to_numpy(dtype=np.float64)
        k = min(max(1, int(pdf["k"].iloc[0])), len(P))
        C, _ = _weighted_kmeans(P, pdf["_w"].to_numpy(dtype=np.float64), k, seed)
        out = pd.DataFrame(C, columns=s)
        out.insert(0, "cond", np.arange(len(C), dtype=np.int32))
        out.insert(0, spec.fleet, pdf[spec.fleet].iloc[0])
        return out

    return sample.groupBy(spec.fleet).applyInPandas(fit, _centre_schema(spec))


def _centre_schema(spec: TelemetrySpec) -> T.StructType:
    settings = [T.StructField(c, T.DoubleType()) for c in spec.settings]
    return T.StructType([T.StructField(spec.fleet, T.StringType()), T.StructField("cond", T.IntegerType()), *settings])


def fit_regimes(df: DataFrame, counts: DataFrame, spec: TelemetrySpec = DEFAULT, seed: int = SEED) -> DataFrame:
    """Regime centres per fleet: ``fleet, cond, <settings>, rows``.

    Fleets without a regime count use k = 1: one centre, the mean of all
    rows with complete settings.  Between steps the centres, one row per fleet
    and regime, pass through Spark's driver.
    """
    s, spark = list(spec.settings), df.sparkSession
    complete = df.dropna(subset=[spec.fleet, *s])
    points = cut_lineage(complete.groupBy(spec.fleet, *s).agg(F.count(F.lit(1)).alias("_w")))
    listed = ", ".join(["cond: int", *[f"_c{i}: double" for i in range(len(s))]])
    means = [(F.sum(F.col(c) * F.col("_w")) / F.sum("_w")).alias(c) for c in s]

    centres = {(r[0], r[1]): tuple(r[2:]) for r in _starting_centres(points, counts, spec, seed).collect()}
    rows, settled = {}, not centres
    while not settled:
        by_fleet = {}
        for (fleet, cond), at in centres.items():
            by_fleet.setdefault(fleet, []).append((cond, *at))
        table = spark.createDataFrame(list(by_fleet.items()), f"`{spec.fleet}` string, _centres array<struct<{listed}>>")
        placed = points.join(maybe_broadcast(table), spec.fleet).withColumn("cond", _nearest_centre(spec))
        step = placed.groupBy(spec.fleet, "cond").agg(*means, F.sum("_w").alias("rows")).collect()
        moved = centres | {(r[0], r[1]): tuple(r[2:-1]) for r in step}
        # Sums differ in their last digits from run to run, so a standstill is one up to rounding.
        settled = np.allclose(list(moved.values()), list(centres.values()), rtol=1e-9, atol=1e-9, equal_nan=True)
        centres, rows = moved, {(r[0], r[1]): r["rows"] for r in step}

    fitted, number = [], {}
    for key, at in sorted(centres.items(), key=lambda entry: (entry[0][0], entry[1])):
        number[key[0]] = number.get(key[0], -1) + 1
        fitted.append((key[0], number[key[0]], *at, rows.get(key, 0)))
    return spark.createDataFrame(fitted, _centre_schema(spec).add("rows", T.LongType()))


def _nearest_centre(spec: TelemetrySpec) -> Column:
    """Number of the nearest of the centres in ``_centres``."""

    def distance(c: Column) -> Column:
        return sum(((c[f"_c{i}"] - F.col(col)) * (c[f"_c{i}"] - F.col(col)) for i, col in enumerate(spec.settings)), F.lit(0.0))

    return F.array_min(F.transform("_centres", lambda c: F.struct(distance(c).alias("d"), c["cond"].alias("cond"))))["cond"]


def assign_regimes(
    df: DataFrame, centres: DataFrame, counts: DataFrame, spec: TelemetrySpec = DEFAULT, single_regime_zero: bool = True
) -> DataFrame:
    """Add ``cond``: the number of the nearest centre of the row's fleet.

    Fleets with k <= 1 give every row cond 0 when ``single_regime_zero``;
    otherwise a row with a null setting gets null.
    """
    s = list(spec.settings)
    table = centres.groupBy(spec.fleet).agg(
        F.collect_list(F.struct(F.col("cond"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(s)])).alias("_centres")
    )
    out = df.join(maybe_broadcast(table), spec.fleet, "left").join(maybe_broadcast(counts), spec.fleet, "left")

    any_null = F.greatest(*[F.col(c).isNull().cast("int") for c in s]) == 1
    cond = F.when(any_null, F.lit(None)).otherwise(_nearest_centre(spec))
    if single_regime_zero:
        # Fleets without complete settings have no centres, and those with k <= 1 need none.
        cond = F.when(F.coalesce("k", F.lit(1)) <= 1, F.lit(0)).otherwise(cond)
    return out.withColumn("cond", cond.cast("int")).drop("_centres", "k")
