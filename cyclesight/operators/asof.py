"""As-of join: each row with the record that was current at its time.

Rows and records are put on one time line, which is cut into slices. Every slice finds
the last record inside it, and takes over the last one of the slices before it. No task
holds the whole time line, even if there is only one key or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def asof_join(rows: DataFrame, records: DataFrame, time: str, since: str, tie: str, keys: list[str] = ()) -> DataFrame:
    """Add to every row the columns of the last record whose ``since`` is at or before ``time``.

    Of records with the same ``since``, that with the largest ``tie`` counts. Records
    without ``since`` never do. Columns are null where there is no record. ``keys``
    must be equal on both sides and are never null.
    """
    keys = list(keys)
    facts = [since, tie, *[c for c in records.columns if c not in {since, tie, *keys}]]
    known = records.where(F.col(since).isNotNull()).select(
        *keys, F.col(since).alias("_at"), F.lit(0).alias("_kind"), F.struct(*facts).alias("_record")
    )
    asked = rows.select(*keys, F.col(time).alias("_at"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    line = known.unionByName(asked, allowMissingColumns=True).repartitionByRange(*keys, "_at", "_kind")
    # Stored, because the slices' last records and the rows must see the same cuts.
    line = cut_lineage(line.withColumn("_slice", F.spark_partition_id()))

    last = line.groupBy(*keys, "_slice").agg(F.max("_record").alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = last.select(*keys, "_slice", F.max("_last").over(before).alias("_earlier"))
    inside = Window.partitionBy(*keys, "_slice").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    current = F.coalesce(F.max("_record").over(inside), F.col("_earlier")).alias("_current")
    found = line.join(earlier, [*keys, "_slice"]).select("_row", current).where(F.col("_row").isNotNull())
    return found.select("_row.*", *[F.col(f"_current.{c}").alias(c) for c in facts])
