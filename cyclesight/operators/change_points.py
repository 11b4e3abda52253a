"""When each sensor of a unit shifted to a new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_finite
from ..functions.segments import level_runs
from ..spec import DEFAULT, TelemetrySpec

MIN_RUN = 20
LIMIT = 5.0
CUT_PRICE = 3.0


def sensor_change_points(
    df: DataFrame, min_run: int = MIN_RUN, limit: float = LIMIT, cut_price: float = CUT_PRICE, spec: TelemetrySpec = DEFAULT
) -> DataFrame:
    """One row per change of level: ``sensor``, ``change_cycle`` (the first cycle after it) and
    the means of the runs before and after it.

    ``df`` holds scaled sensors; null and non-finite values are left out. Rows of one
    cycle are averaged, then limited to ``limit`` either way, so that single spikes
    don't pass for a new level. A cut costs ``cut_price`` times the logarithm of the
    course's length. A unit's history is handled in one task.
    """
    series, sensors = list(spec.series), list(spec.sensors)
    means = [F.avg(F.when(is_finite(s), F.col(s))) for s in sensors]
    limited = [F.greatest(F.lit(-limit), F.least(F.lit(limit), m)).alias(s) for s, m in zip(sensors, means)]
    has_mean = [F.when(m.isNotNull(), x).alias(s) for s, m, x in zip(sensors, means, limited)]
    cycles = df.groupBy(*series, spec.cycle).agg(*has_mean)
    found = "sensor string, change_cycle long, mean_before double, mean_after double"
    schema = T.StructType([*[df.schema[c] for c in series], *T.StructType.fromDDL(found)])

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(spec.cycle)
        cycle, values = pdf[spec.cycle].to_numpy(), pdf[sensors].to_numpy(dtype=np.float64)
        present = ~np.isnan(values)
        lengths = present.sum(axis=0)
        changes = []
        for n in np.unique(lengths[lengths >= 2 * min_run]):
            alike = np.flatnonzero(lengths == n)
            courses = np.stack([values[present[:, i], i] for i in alike])
            for i, course, begins in zip(alike, courses, level_runs(courses, min_run, cut_price * math.log(n))):
                levels = [run.mean() for run in np.split(course, begins[1:])]
                at = cycle[present[:, i]][begins[1:]]
                changes += [(sensors[i], *change) for change in zip(at, levels[:-1], levels[1:])]
        out = pd.DataFrame(changes, columns=schema.names[len(series) :])
        for place, c in enumerate(series):
            out.insert(place, c, pdf[c].iloc[0])
        return out

    return cycles.groupBy(*series).applyInPandas(cut, schema)
