"""Broadcast decisions.

Two kinds of small tables are joined back to row-level data here:

* tables whose row count is bounded by construction, such as one row per
  fleet or per fleet and regime; fleets come from a fixed catalog.  They are broadcast with ``maybe_broadcast``;
* tables that may grow with the data, such as one row per unit.  Those are
  joined without a hint, and adaptive query execution picks a broadcast only
  when the runtime size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.

Fitted isolation forests are broadcast only after checking their size
(``operators.forest``), with a shuffle-based scoring path beyond the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def maybe_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a table bounded by construction (keys x constant)."""
    return F.broadcast(df)
