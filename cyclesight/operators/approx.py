"""Approximate summaries with bounded error, for monitoring at fleet scale.

All are single-pass mergeable sketches (``percentile_approx``'s quantile
summary, ``approx_count_distinct``'s HyperLogLog++), so they aggregate
map-side and never sort a fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_finite
from ..spec import DEFAULT, TelemetrySpec
from .broadcasting import maybe_broadcast
from .curve import scored_rows

QUANTILES = (0.05, 0.5, 0.95)


def sensor_quantiles(
    df: DataFrame, spec: TelemetrySpec = DEFAULT, quantiles=QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of every sensor's finite values per fleet;
    rank error at most ``n / accuracy``."""
    aggs = []
    for s in spec.sensors:
        v = F.when(is_finite(s), F.col(s))
        aggs += [F.count(v).alias(f"n__{s}"), F.percentile_approx(v, list(quantiles), accuracy).alias(f"q__{s}")]
    wide = df.groupBy(spec.fleet).agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(s).alias("sensor"), F.col(f"n__{s}").alias("n"), F.col(f"q__{s}").alias("qs")) for s in spec.sensors]
    )
    out = wide.select(spec.fleet, F.explode(rows).alias("_r")).select(spec.fleet, "_r.*")
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    return out.select(
        spec.fleet, "sensor", F.col("n").cast("long").alias("n"), *[F.col("qs")[i].alias(nm) for i, nm in enumerate(names)]
    )


def fleet_counts(df: DataFrame, spec: TelemetrySpec = DEFAULT, rsd: float = 0.005) -> DataFrame:
    """Exact rows and approximate distinct units per fleet."""
    return df.groupBy(spec.fleet).agg(
        F.approx_count_distinct(spec.unit, rsd).cast("long").alias("units_approx"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def count_below(df: DataFrame, key: str, bounds: str, name: str, most: int) -> DataFrame:
    """``df`` with the column ``name``: how many of the ascending ``bounds`` (at most ``most``) lie strictly below ``key``.

    A binary search with a column per step. Each step reads one bound by its place, so
    it stays within generated code and its cost doesn't depend on how many bounds there are.
    """
    df = df.withColumn(name, F.lit(0))
    for power in range(most.bit_length() - 1, -1, -1):
        # There is no bound beyond the last one, and null is not below the key.
        further = F.get(bounds, F.col(name) + (2**power - 1)) < F.col(key)
        df = df.withColumn(name, F.col(name) + F.when(further, 2**power).otherwise(0))
    return df


def approx_roc_auc(df: DataFrame, keys: list[str], score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """ROC-AUC from equal-frequency score bins instead of a full sort.

    Pairs in different bins are ordered exactly; pairs inside one bin count
    one half, so the error is at most ``max_bin_negatives / (2 N)``, about
    ``1 / (2 bins)`` of the negative share.  Equal scores always share a bin.
    """
    rows = scored_rows(df, score)
    fractions = [i / bins for i in range(1, bins)]
    bounds = rows.groupBy(*keys).agg(F.array_distinct(F.percentile_approx(score, fractions, 10 * bins)).alias("_b"))
    binned = count_below(rows.join(bounds, keys), score, "_b", "_bin", bins)
    hist = binned.groupBy(*keys, "_bin").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )
    # Negatives in lower bins, per bin: a small table (keys x bins).
    w = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_q_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    agg = hist.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("_q_below") + F.col("neg") / 2)).alias("_num"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    return agg.select(
        *keys, F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos") * F.col("n_neg"))).alias("auc_approx")
    )


def approx_prevalence_threshold(
    df: DataFrame, keys: list[str], score: str = "score", label: str = "label", grid: int = 2000
) -> DataFrame:
    """The k-th largest score (k = positives, exact) from a quantile summary.

    The summary answers ranks on a grid of ``grid`` fractions with rank error
    ``n / (10 grid)``; picking the grid point nearest rank ``n - k + 1`` keeps
    the answer within ``n / grid`` ranks of the exact k-th largest.  With no
    positive the threshold is the largest score plus 1, exactly.
    """
    rows = scored_rows(df, score)
    fractions = [i / grid for i in range(1, grid + 1)]
    summary = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("k"),
        F.max(score).alias("_max"),
        F.percentile_approx(score, fractions, 10 * grid).alias("_q"),
    )
    rank = (F.col("_n") - F.col("k") + 1).cast("double") / F.col("_n")
    idx = F.least(F.greatest(F.round(rank * grid).cast("int"), F.lit(1)), F.lit(grid))
    thr = summary.select(
        *keys, "k", F.when(F.col("k") == 0, F.col("_max") + 1).otherwise(F.element_at("_q", idx)).alias("threshold")
    )
    flagged = rows.join(thr, keys).groupBy(*keys).agg(
        F.sum(F.when(F.col(score) >= F.col("threshold"), 1).otherwise(0)).cast("long").alias("flagged_approx")
    )
    return thr.join(flagged, keys)
