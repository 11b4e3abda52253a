"""Share of units that outlive each cycle, by the product-limit estimator (Kaplan and Meier, 1958)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unit_survival(units: DataFrame, keys: list[str]) -> DataFrame:
    """Survival per cycle at which a unit failed.

    ``units`` has one row per unit: ``keys``, the ``cycle`` at which it was last seen,
    and ``failed``, which is false for units still running then. Returns ``at_risk``,
    the units that failed or were last seen at this cycle or later, ``failures`` and
    ``survival``. Units are counted per cycle first, so the running sums only see as
    many rows as lives differ in length.
    """
    ends = units.groupBy(*keys, "cycle").agg(
        F.count(F.lit(1)).alias("_ended"), F.count(F.when(F.col("failed"), 1)).alias("failures")
    )
    later = Window.partitionBy(*keys).orderBy(F.desc("cycle"))
    steps = ends.withColumn("at_risk", F.sum("_ended").over(later)).where(F.col("failures") > 0)
    outlive = (F.col("at_risk") - F.col("failures")) / F.col("at_risk")
    until = Window.partitionBy(*keys).orderBy("cycle")
    return steps.select(*keys, "cycle", "at_risk", "failures", F.product(outlive).over(until).alias("survival"))
