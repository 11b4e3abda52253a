"""Scores for readings as they arrive: each is scored once, against what its unit showed before.

The state of a unit is a random sample of its earlier readings, of fixed size however long
the unit runs. Scores are written once and never revised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.columns import sanitize
from ..functions.half_spaces import UnitSample, score_arrivals
from ..spec import DEFAULT, SEED, TelemetrySpec
from .telemetry import batch_writer

CHAINS, CUTS, SAMPLE = 25, 16, 64


def online_score_stream(
    rows: DataFrame, out: str, checkpoint: str, n_chains: int = CHAINS, n_cuts: int = CUTS, sample: int = SAMPLE, seed: int = SEED, spec: TelemetrySpec = DEFAULT
):
    """Write one row with its ``score`` for every row that arrives, late and repeated ones included.

    Rows of a unit that arrive together are taken by cycle, those without one first. Scores lie
    between 0 and 1, higher is more anomalous; a unit's first row scores 0.5.
    """
    sensors, series = list(spec.sensors), list(spec.series)
    features = rows.select(*series, spec.cycle, *[sanitize(s).alias(s) for s in sensors])
    output = T.StructType([*[features.schema[c] for c in (*series, spec.cycle)], T.StructField("score", T.DoubleType())])

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(batches), ignore_index=True)
        arrived = arrived.sort_values([spec.cycle, *sensors], na_position="first", ignore_index=True)
        seen, kept = state.get if state.exists else (0, b"")
        earlier = UnitSample(sample, seed, seen, np.frombuffer(kept).reshape(-1, len(sensors)).copy())
        scores = score_arrivals(arrived[sensors].to_numpy(dtype=np.float64), earlier, n_chains, n_cuts)
        state.update((earlier.seen, earlier.rows.tobytes()))
        columns = dict(zip(series, key, strict=True)) | {spec.cycle: arrived[spec.cycle].astype("Int64"), "score": scores}
        yield pd.DataFrame(columns)

    scored = features.groupBy(*series).applyInPandasWithState(update, output, "seen long, kept binary", "append", GroupStateTimeout.NoTimeout)
    writer = scored.writeStream.outputMode("append").foreachBatch(batch_writer(out))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
