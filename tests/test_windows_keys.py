"""Window features, keys and buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cyclesight.functions.columns import row_hash_bucket, row_key, sanitize, series_bucket
from pyspark.sql import Window

from cyclesight.operators import windows
from cyclesight.operators.windows import _feature_columns, bucket_window_features, series_window_features
from cyclesight.session import readings
from cyclesight.spec import TelemetrySpec

SPEC = TelemetrySpec(settings=(), sensors=("x",))


def bucket_window_features_direct(df, sensors, bucket, window=20, stats=("rm", "rs", "dl"), spec=SPEC):
    """The plain form: one window over each whole (fleet, bucket) stream."""
    order = [spec.unit, *[c for c in spec.tie_order if c in df.columns]]
    lagged = Window.partitionBy(spec.fleet, bucket).orderBy(*order)
    frame = lagged.rowsBetween(-(window - 1), 0)
    return df.select("*", *_feature_columns(sensors, frame, lagged, window, stats))


def test_window_worked_example(spark):
    df = spark.createDataFrame([("F", 1, c, x) for c, x in enumerate([1.0, 2.0, 4.0, 8.0, 16.0], 1)],
                               "fleet_code string, unit_nr long, time_cycles long, x double")
    out = series_window_features(df, ["x"], window=3, spec=SPEC).orderBy("time_cycles").collect()
    assert [r.x_rm for r in out] == pytest.approx([1, 1.5, 7 / 3, 14 / 3, 28 / 3])
    assert [r.x_rs for r in out] == pytest.approx([0, 0.707107, 1.527525, 3.055050, 6.110101], abs=1e-6)
    assert [r.x_dl for r in out] == [0, 0, 0, 7, 14]


def test_keys_worked_example(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)], "u long, c long")
    out = df.select(row_key("u", "c").alias("rid"), series_bucket("u").alias("e")).withColumn(
        "h", F.hash(F.col("rid"), F.lit(42))).withColumn("b", row_hash_bucket("rid")).collect()
    assert [r.rid for r in out] == [100001, 100002, 100003, 100004, 200001]
    assert [r.h for r in out] == [-1781640575, -2141880504, -2124677194, 520609608, -1634578694]
    assert [r.b for r in out] == [3, 0, 2, 0, 2]
    assert [r.e for r in out] == [1, 1, 1, 1, 2]


def test_row_key_rejects_cycle_out_of_range(spark):
    df = spark.createDataFrame([(1, 100000)], "u long, c long")
    with pytest.raises(Exception, match="row key out of range"):
        df.select(row_key("u", "c")).collect()


def test_bucket_windows_equal_one_big_window(spark, data_root, many_slices):
    """The unit-sliced computation with halos equals one window per bucket,
    including short units, repeats and nulls of the odd tables, with unit
    positions summed over many slices."""
    df = readings(spark, str(data_root / "odd")).withColumn(
        "rand_part", row_hash_bucket(row_key("unit_nr", "time_cycles")))
    sensors = ["s_2", "s_7", "s_9"]
    keys = ["fleet_code", "rand_part", "unit_nr", "time_cycles", "setting_1", "setting_2", "setting_3", *sensors]
    feats = [f"{s}_{t}" for s in sensors for t in ("rm", "rs", "dl")]
    sliced = bucket_window_features(df.select(*keys), sensors, "rand_part", spec=TelemetrySpec(sensors=tuple(sensors)))
    direct = bucket_window_features_direct(df.select(*keys), sensors, "rand_part", spec=TelemetrySpec(sensors=tuple(sensors)))
    a = sliced.select(*keys, *feats).exceptAll(direct.select(*keys, *feats))
    b = direct.select(*keys, *feats).exceptAll(sliced.select(*keys, *feats))
    assert sliced.count() == direct.count() == df.count()
    assert a.count() == 0 and b.count() == 0


@pytest.mark.parametrize("bits", [0, 2])
def test_bucket_windows_reach_back_over_many_slices(spark, monkeypatch, bits):
    """Units of one to four rows each, so that a frame spans more units than a slice has."""
    monkeypatch.setattr(windows, "SLICE_BITS", bits)
    df = spark.range(400).select(
        F.lit("F").alias("fleet_code"), (F.col("id") % 3).alias("b"), F.floor(F.sqrt("id") * 7 - 60).alias("unit_nr"),
        F.col("id").alias("time_cycles"), F.round(F.sin("id") * 100).alias("x"),
    )
    names = [*df.columns, "x_rm", "x_rs", "x_dl"]
    sliced = bucket_window_features(df, ["x"], "b", spec=SPEC).select(names).orderBy("time_cycles").collect()
    assert sliced == bucket_window_features_direct(df, ["x"], "b").select(names).orderBy("time_cycles").collect()


def test_batch_features_equal_window_aggregates(spark):
    """Made-up values with nulls, NaN and infinities, in a series that spans several batches."""
    odd = F.when(F.col("c") % 13 == 0, None).when(F.col("c") % 97 == 5, float("nan")).when(F.col("c") % 89 == 7, float("inf"))
    df = spark.range(900).select(
        F.lit("F").alias("fleet_code"), (F.col("id") % 3 + F.col("id") % 2).alias("unit_nr"), F.col("id").alias("time_cycles"), F.col("id").alias("c")
    ).withColumn("x", odd.otherwise(F.sin("c") * 1000)).drop("c")
    part = Window.partitionBy("fleet_code", "unit_nr").orderBy("time_cycles", "x")
    names = ["time_cycles", "x", "x_rm", "x_rs", "x_dl"]
    expected = df.select("*", *_feature_columns(["x"], part.rowsBetween(-19, 0), part, 20, ("rm", "rs", "dl"))).select(*names)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        found = series_window_features(df, ["x"], spec=SPEC).select(*names).orderBy("time_cycles").collect()
        finite = series_window_features(df, ["x"], spec=SPEC, finite="zero").select(*names).orderBy("time_cycles").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [str(r) for r in found] == [str(r) for r in expected.orderBy("time_cycles").collect()]
    made_finite = expected.select("time_cycles", *[sanitize(c, "zero").alias(c) for c in names[1:]]).orderBy("time_cycles")
    assert finite == made_finite.collect()
