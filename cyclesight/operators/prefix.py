"""Exact running totals over a large ordered group without one giant task.

A running-sum window partitioned by a low-cardinality key (a fleet, a
fleet-and-configuration) sends every row of that key to a single task.  Here
rows are first range-partitioned by key and order value, and each partition is
a slice.  The slices are summed, their totals (one row per key and slice) are
turned into offsets, and the running sum inside each slice is shifted by its
offset.  The number of slices is that of the session's shuffle partitions, so
it is sized along with the data; the result is exact wherever the cuts fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def running_totals(
    df: DataFrame, part: list[str], key: str, values: list[str], descending: bool = False, prefix: str = "cum_", whole: str | None = None
) -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over all rows of the same ``part``
    whose ``key`` comes at or before this row's in the given direction.  With
    ``whole`` also add ``<whole><v>``, the sum over all rows of the ``part``.

    ``key`` must be unique within ``part`` (pre-aggregate ties first) and
    must not be null or NaN.
    """
    ordered = df.withColumn("_key", -F.col(key) if descending else F.col(key)).repartitionByRange(*part, "_key")
    # Stored, because the totals and the rows must see the same cuts.
    sliced = cut_lineage(ordered.withColumn("_slice", F.spark_partition_id()))
    totals = sliced.groupBy(*part, "_slice").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*part).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = [] if whole is None else [F.sum(f"_t_{v}").over(Window.partitionBy(*part)).alias(f"{whole}{v}") for v in values]
    offsets = totals.select(
        *part, "_slice", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values], *sums
    )
    inside = Window.partitionBy(*part, "_slice").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    out = sliced.join(offsets, [*part, "_slice"]).select(
        "*", *[(F.sum(v).over(inside) + F.col(f"_o_{v}")).alias(f"{prefix}{v}") for v in values]
    )
    return out.drop("_key", "_slice", *[f"_o_{v}" for v in values])
