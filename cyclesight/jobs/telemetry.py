"""Jobs over the typed telemetry table: labels, keys, profiles, summaries,
data quality and window features.  Each takes a session and the folder
holding the Parquet tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import assemble, sanitize, series_uid
from ..functions.columns import row_hash_bucket as _row_hash_bucket
from ..functions.columns import row_key as _row_key
from ..functions.columns import series_bucket as _series_bucket
from ..operators import labels as L
from ..operators import profile as P
from ..operators import quality as Q
from ..operators.windows import bucket_window_features as bucket_window_features_op
from ..operators.windows import feature_names
from ..operators.windows import series_window_features as series_window_features_op
from ..session import read_table, readings, work_dir
from .models import pooled_features
from ..sources.store import read_store, write_by_fleet
from ..spec import DEFAULT, SENSORS

KEY3 = ["fleet_code", "unit_nr", "time_cycles"]


def remaining_life(spark: SparkSession, tables: str) -> DataFrame:
    """Cycles left until each unit's last recorded cycle, on every reading."""
    return L.remaining_life(readings(spark, tables)).select(*KEY3, "max_cycle", "RUL")


def horizon_label(spark: SparkSession, tables: str) -> DataFrame:
    """Degradation label: 1 within 30 cycles (inclusive) of the unit's last cycle."""
    return L.horizon_label(readings(spark, tables)).select(*KEY3, "RUL", "label")


def series_lifetime(spark: SparkSession, tables: str) -> DataFrame:
    """Each unit's last recorded cycle on every one of its readings."""
    return L.series_lifetime(readings(spark, tables)).select(*KEY3, "max_cycle")


def unit_summary(spark: SparkSession, tables: str) -> DataFrame:
    """First and last cycle, readings and degraded readings per unit."""
    return L.unit_summary(readings(spark, tables))


def row_key(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric row key ``unit * 100000 + cycle``; fails on keys that could collide."""
    r = readings(spark, tables)
    return r.select(*KEY3, _row_key("unit_nr", "time_cycles").alias("row_id"))


def series_key(spark: SparkSession, tables: str) -> DataFrame:
    """String key ``<fleet>_<unit>`` per unit history, unique across fleets."""
    r = readings(spark, tables).select("fleet_code", "unit_nr").distinct()
    return r.select("fleet_code", "unit_nr", series_uid("fleet_code", "unit_nr").alias("uid"))


def row_hash_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Row-hash model bucket: a unit's cycles are scattered over four buckets."""
    r = readings(spark, tables)
    rid = _row_key("unit_nr", "time_cycles")
    return r.select(*KEY3, rid.alias("row_id"), _row_hash_bucket(rid).alias("rand_part"))


def series_bucket(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-unit model bucket: ``unit mod 4``."""
    r = readings(spark, tables).select("fleet_code", "unit_nr").distinct()
    return r.select("fleet_code", "unit_nr", _series_bucket("unit_nr").alias("eng_part"))


def sanitize_features(spark: SparkSession, tables: str, mode: str = "zero") -> DataFrame:
    """Sensors made finite before model fitting (mode ``zero`` or ``clamp``)."""
    r = readings(spark, tables)
    return r.select(*KEY3, *[sanitize(s, mode).alias(s) for s in SENSORS])


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 21 sensors packed, in order, into one feature array per reading."""
    r = readings(spark, tables)
    return r.select(*KEY3, assemble(SENSORS).alias("features"))


def sensor_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Sample stddev and non-null count of every sensor per fleet, one pass."""
    return P.sensor_profile(readings(spark, tables))


def informative_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Per fleet, the sensors whose stddev is defined, finite and above 1e-6."""
    return P.informative_sensors(readings(spark, tables))


def pooled_informative_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """The informative sensors of all fleets pooled together."""
    return P.pooled_informative_sensors(readings(spark, tables))


def feature_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Ordered window-feature names of the flagship detector, per fleet."""
    return P.feature_catalog(P.informative_sensors(readings(spark, tables)))


def fleet_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Units and readings per fleet, with a grand total row."""
    return P.fleet_summary(readings(spark, tables))


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Readings per degradation label."""
    return P.class_balance(L.horizon_label(readings(spark, tables)))


def anomaly_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of degraded readings and row count per fleet."""
    return P.anomaly_rate(L.horizon_label(readings(spark, tables)))


def bucket_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Model-group sizes of both bucket schemes, to expose skew before fitting."""
    return P.bucket_balance(readings(spark, tables))


def dedupe_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Exact repeated deliveries removed; stored partitioned by fleet and read back."""
    path = work_dir(spark, "deduplicated")
    write_by_fleet(Q.dedupe(readings(spark, tables)), path)
    return read_store(spark, path, list(DEFAULT.columns), schema=readings(spark, tables).schema)


def conflicting_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Cycle keys delivered more than once with different values."""
    return Q.conflicting_readings(readings(spark, tables))


def cycle_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Units whose cycle counter has holes."""
    return Q.cycle_gap_report(readings(spark, tables))


def telemetry_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Data-quality counts per fleet, stored as a monitoring table and read back."""
    path = work_dir(spark, "quality-report")
    Q.telemetry_quality_report(readings(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _window_job(spark, tables, stat: str) -> DataFrame:
    r = readings(spark, tables)
    feats = series_window_features_op(r, SENSORS, stats=(stat,), carry=KEY3)
    return feats.select(*KEY3, *[f"{s}_{stat}" for s in SENSORS])


def rolling_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of each sensor over the row and the 19 before it in its unit's history."""
    return _window_job(spark, tables, "rm")


def rolling_std(spark: SparkSession, tables: str) -> DataFrame:
    """Sample stddev of each sensor over the same 20-row frame (0 below two values)."""
    return _window_job(spark, tables, "rs")


def lag_delta(spark: SparkSession, tables: str) -> DataFrame:
    """Each sensor minus its value 20 rows earlier in the unit's history."""
    return _window_job(spark, tables, "dl")


def _first_unit_rows(r: DataFrame, fleet: str) -> DataFrame:
    """Rows of the fleet's smallest unit number, found by a join (no collect)."""
    rows = r.where(F.col("fleet_code") == F.lit(fleet))
    first = rows.agg(F.min("unit_nr").alias("unit_nr"))
    return rows.join(F.broadcast(first), "unit_nr")


def series_trace(spark: SparkSession, tables: str, fleet: str = "FLT149", n: int = 10,
                 columns=("time_cycles", "s_2", "s_3", "s_4")) -> DataFrame:
    """The first ``n`` cycles of one unit (the fleet's smallest unit number)."""
    rows = _first_unit_rows(readings(spark, tables), fleet)
    w = Window.partitionBy("fleet_code", "unit_nr").orderBy(*DEFAULT.tie_order)
    ranked = rows.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n).select("position", *columns)


def unit_feature_trace(spark: SparkSession, tables: str, fleet: str = "FLT149", sensor: str = "s_4",
                       n: int = 10) -> DataFrame:
    """One unit's first ``n`` cycles with a sensor and its window features."""
    rows = _first_unit_rows(readings(spark, tables), fleet)
    feats = series_window_features_op(rows, [sensor])
    w = Window.partitionBy("fleet_code", "unit_nr").orderBy(*DEFAULT.tie_order)
    ranked = feats.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n).select(
        "position", "time_cycles", sensor, f"{sensor}_rm", f"{sensor}_rs", f"{sensor}_dl"
    )


def fleets_table(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fleets")


def series_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Per-unit window features of every sensor: rolling mean, rolling
    deviation and 20-row delta, raw sensors first, over each unit's history."""
    r = readings(spark, tables)
    return series_window_features_op(r, SENSORS).select(*KEY3, *feature_names(SENSORS))


def bucket_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """The same features computed over row-hash buckets ordered by (unit,
    cycle), so frames skip cycles and run across units."""
    r = readings(spark, tables)
    rid = _row_key("unit_nr", "time_cycles")
    r = r.withColumn("row_id", rid).withColumn("rand_part", _row_hash_bucket(rid))
    return bucket_window_features_op(r, SENSORS, "rand_part").select(*KEY3, "row_id", "rand_part", *feature_names(SENSORS))


def pooled_window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Fleet-wide scoring features: pooled kept sensors with their rolling
    mean and 20-row delta per series key, made finite."""
    r = readings(spark, tables)
    keep_row = P.pooled_informative_sensors(r).first()
    feats, _ = pooled_features(r, list(keep_row["keep_sensors"]) if keep_row else [])
    return feats
