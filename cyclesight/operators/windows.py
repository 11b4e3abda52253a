"""Rolling window features: rolling mean, rolling sample deviation and a lag
delta, computed per kept sensor over row frames.

``series_window_features`` keeps every unit's history together (the frame
never leaves the unit).  ``bucket_window_features`` reproduces the
"partition-unaware" ablation: frames run over a whole row-hash bucket ordered
by (unit, cycle), so they skip cycles and cross from one unit into the next.

All features of one call share one window specification, so the plan has a
single Exchange, Sort and Window.  That window only numbers the rows of each
series.  Means and deviations of double columns are then taken over whole
batches of the ordered rows (``functions.rolling``): as window aggregates,
each row would go through its frame again for every sensor and statistic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import DOUBLE_MAX, sanitize
from ..functions.rolling import rolling_batches
from ..session import cut_lineage, shuffle_partitions
from ..spec import DEFAULT, WINDOW, TelemetrySpec
from .prefix import running_totals

STATS = ("rm", "rs", "dl")
#: Units whose numbers agree but for so many last bits make up a slice of a bucket.
SLICE_BITS = 6


def _feature_columns(sensors, frame, lagged, window: int, stats) -> list[Column]:
    cols = []
    for c in sensors:
        x = F.col(c)
        if "rm" in stats:
            cols.append(F.avg(x).over(frame).alias(f"{c}_rm"))
        if "rs" in stats:
            cols.append(F.coalesce(F.stddev_samp(x).over(frame), F.lit(0.0)).alias(f"{c}_rs"))
        if "dl" in stats:
            cols.append((x - F.coalesce(F.lag(x, window).over(lagged), x)).alias(f"{c}_dl"))
    return cols


def _with_features(df: DataFrame, sensors, part: list[str], order: list[str], window: int, stats, finite: str | None, packed: list[str] | None = None, carry: list[str] | None = None, together: list[str] | None = None) -> DataFrame:
    """``df`` with the features of its rows, whose frames stay within ``part``."""
    if together is not None:
        # Each part lies within one group, so the window needs no shuffle of its own and leaves the groups in order.
        df, part = df.repartition(shuffle_partitions(df.sparkSession), *together), list(dict.fromkeys([*together, *part]))
    lagged = Window.partitionBy(*part).orderBy(*order)
    if any(df.schema[c].dataType != T.DoubleType() for c in sensors):
        # Other types keep their own arithmetic.
        out = df.select("*", *_feature_columns(sensors, lagged.rowsBetween(-(window - 1), 0), lagged, window, stats))
        out = out if finite is None else out.withColumns({c: sanitize(c, finite) for c in feature_names(sensors, stats)})
        if packed is not None:
            return out.select(*packed, F.array(*feature_names(sensors, stats)).alias("features"))
        return out if carry is None else out.select(*carry, *feature_names(sensors, stats)[len(sensors) :])
    names = feature_names(sensors, [s for s in STATS if s in stats])[len(sensors) :]
    largest = {None: None, "zero": 0.0, "clamp": DOUBLE_MAX}[finite]
    numbered = df.withColumn("_place", F.row_number().over(lagged))
    if packed is None:
        if carry is not None:
            numbered = numbered.select(*dict.fromkeys([*carry, *sensors]), "_place")
        schema = T.StructType([*[df.schema[c] for c in carry or df.columns], *[T.StructField(name, T.DoubleType()) for name in names]])
    else:
        schema = T.StructType([*[df.schema[c] for c in packed], T.StructField("features", T.ArrayType(T.DoubleType()))])
        numbered = numbered.select(*packed, *sensors, "_place")
    return numbered.mapInArrow(
        lambda batches: rolling_batches(batches, list(sensors), window, stats, "_place", largest, packed, carry), schema
    )


def feature_names(sensors, stats=STATS) -> list[str]:
    """Raw sensors first, then each sensor's statistics in order."""
    return [*sensors, *[f"{c}_{s}" for c in sensors for s in stats]]


def series_window_features(
    df: DataFrame,
    sensors,
    window: int = WINDOW,
    stats=STATS,
    spec: TelemetrySpec = DEFAULT,
    series: tuple[str, ...] | None = None,
    finite: str | None = None,
    packed: list[str] | None = None,
    carry: list[str] | None = None,
    together: list[str] | None = None,
) -> DataFrame:
    """Features over each unit's own history, ordered by cycle (ties broken
    by every value column so results never depend on storage order).  ``finite``
    names a mode of ``functions.columns.sanitize`` for the sensors and features returned.
    With ``packed`` only these columns are returned and ``features``, an array of what ``feature_names``
    lists; it needs ``finite``.  With ``carry`` only these columns are returned and the statistics.
    ``together`` names columns that are the same in all rows of a series: rows that agree in them
    then come out one after the other in one partition."""
    part = list(series if series is not None else spec.series)
    order = [c for c in spec.tie_order if c in df.columns]
    return _with_features(df, sensors, part, order, window, stats, finite, packed, carry, together)


def bucket_window_features(
    df: DataFrame,
    sensors,
    bucket: str,
    window: int = WINDOW,
    stats=STATS,
    spec: TelemetrySpec = DEFAULT,
    finite: str | None = None,
    packed: list[str] | None = None,
    together: list[str] | None = None,
) -> DataFrame:
    """Features over a whole (fleet, bucket) stream ordered by (unit, cycle).

    A bucket holds a quarter of a fleet, far too much for one window task.
    The stream is therefore cut between units into slices of up to ``2 ** SLICE_BITS``
    unit numbers.  Each slice is computed on its own, together with a halo of the
    ``window`` rows that precede it in the bucket order (which may come from several
    earlier slices).  Halo rows only feed the frames and are dropped after.
    Slice start positions come from exact running totals, and halo rows find
    the slices they feed through an equi-join on position blocks of width
    ``window``, so no step holds a whole bucket.  Only the last few units of a slice
    are looked through for halo rows, so all other rows are shuffled once.
    ``packed`` and ``together`` as in ``series_window_features``.
    """
    part = [spec.fleet, bucket]
    order = [spec.unit, *[c for c in spec.tie_order if c in df.columns]]
    rows = df.withColumn("_target", F.shiftright(F.col(spec.unit).cast("long"), SLICE_BITS))

    # Start and end position of every slice within the bucket stream.
    units = cut_lineage(rows.groupBy(*part, "_target", spec.unit).agg(F.count(F.lit(1)).alias("_n")))
    slices = running_totals(units.groupBy(*part, "_target").agg(F.sum("_n").alias("_n")), part, "_target", ["_n"], prefix="_end")
    slices = cut_lineage(slices.select(*part, "_target", (F.col("_end_n") - F.col("_n")).alias("_before"), F.col("_end_n").alias("_end")))

    # Halo candidates: the last `window` rows of each slice.  Row r at
    # position p feeds every later slice whose first row lies in (p, p + window].
    w_slice = Window.partitionBy(*part, "_target")
    later = F.sum("_n").over(w_slice.orderBy(F.col(spec.unit).desc()).rowsBetween(Window.unboundedPreceding, -1))
    last = units.withColumn("_later", F.coalesce(later, F.lit(0))).where(F.col("_later") < window)
    # Stored, so that its size is known before the rows are shuffled for the join.
    tails = rows.join(cut_lineage(last.select(*part, spec.unit)), [*part, spec.unit], "left_semi")
    tails = tails.withColumn("_from_end", F.row_number().over(w_slice.orderBy(*[F.col(c).desc_nulls_last() for c in order])) - 1)
    tails = tails.where(F.col("_from_end") < window).join(slices.select(*part, "_target", "_end"), [*part, "_target"])
    tails = tails.withColumn("_pos", F.col("_end") - F.col("_from_end")).drop("_end", "_from_end", "_target")
    tails = tails.withColumn(
        "_block", F.explode(F.array_distinct(F.array(
            F.floor((F.col("_pos") + 1) / window), F.floor((F.col("_pos") + window) / window)
        )))
    )
    starts = slices.select(
        *part,
        "_target",
        (F.col("_before") + 1).alias("_start"),
        F.floor((F.col("_before") + 1) / window).alias("_block"),
    )
    halo = (
        tails.join(starts, [*part, "_block"])
        .where((F.col("_start") > F.col("_pos")) & (F.col("_start") <= F.col("_pos") + window))
        .drop("_block", "_start", "_pos")
        .withColumn("_halo", F.lit(True))
    )
    stream = rows.withColumn("_halo", F.lit(False)).unionByName(halo)

    out = _with_features(stream, sensors, [*part, "_target"], order, window, stats, finite, packed and [*packed, "_halo"], together=together)
    return out.where(~F.col("_halo")).drop("_halo", "_target")
