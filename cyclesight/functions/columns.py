"""Column expressions shared by the operators.  All are Spark built-ins, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import BUCKETS, ROW_STRIDE, SEED

LONG_MAX = 9223372036854775807
DOUBLE_MAX = 1.7976931348623157e308


def row_key(unit: Column | str, cycle: Column | str, stride: int = ROW_STRIDE) -> Column:
    """``unit * stride + cycle`` as a long; fails on a cycle outside
    ``[0, stride)`` or on overflow, since keys could then collide."""
    unit, cycle = F.col(unit) if isinstance(unit, str) else unit, F.col(cycle) if isinstance(cycle, str) else cycle
    unit = unit.cast("long")
    cycle = cycle.cast("long")
    limit = (LONG_MAX - (stride - 1)) // stride
    bad = (cycle < 0) | (cycle >= stride) | (F.abs(unit) > F.lit(limit))
    message = F.concat(
        F.lit("row key out of range for unit_nr="),
        F.coalesce(unit.cast("string"), F.lit("null")),
        F.lit(" time_cycles="),
        F.coalesce(cycle.cast("string"), F.lit("null")),
    )
    return F.when(bad, F.raise_error(message).cast("long")).otherwise(unit * F.lit(stride) + cycle)


def series_uid(fleet: Column | str, unit: Column | str) -> Column:
    """String key ``<fleet>_<unit>`` that stays unique when fleets are pooled."""
    fleet = F.col(fleet) if isinstance(fleet, str) else fleet
    unit = F.col(unit) if isinstance(unit, str) else unit
    return F.concat_ws("_", fleet, unit.cast("long").cast("string"))


def row_hash_bucket(row_id: Column | str, buckets: int = BUCKETS, seed: int = SEED) -> Column:
    """Bucket scattering a unit's cycles: ``|murmur3(row_id as long, seed as
    int)| mod buckets``, the absolute value taken in 64 bits."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.hash(row_id.cast("long"), F.lit(seed).cast("int")).cast("long")
    return (F.abs(h) % F.lit(buckets)).cast("int")


def series_bucket(unit: Column | str, buckets: int = BUCKETS) -> Column:
    """Bucket holding a unit's whole history: ``unit mod buckets``, non-negative."""
    unit = F.col(unit) if isinstance(unit, str) else unit
    return F.pmod(unit.cast("long"), F.lit(buckets)).cast("int")


def sanitize(c: Column | str, mode: str = "zero") -> Column:
    """Make a feature finite.  Null and NaN become 0.  Infinities become 0 in
    mode ``zero`` and the largest finite double of their sign in ``clamp``."""
    c = F.col(c) if isinstance(c, str) else c
    c = c.cast("double")
    if mode == "zero":
        pos, neg = F.lit(0.0), F.lit(0.0)
    elif mode == "clamp":
        pos, neg = F.lit(DOUBLE_MAX), F.lit(-DOUBLE_MAX)
    else:
        raise ValueError(f"unknown sanitize mode {mode!r}")
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(0.0))
        .when(c == F.lit(float("inf")), pos)
        .when(c == F.lit(float("-inf")), neg)
        .otherwise(c)
    )


def is_finite(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def assemble(cols: list[str] | tuple[str, ...]) -> Column:
    """Pack named columns, in order, into one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def uniform_hash(*cols: Column | str, seed: int = SEED) -> Column:
    """A deterministic value in [0, 1) from the content of the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
