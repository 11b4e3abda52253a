"""Operating regimes and streaming restarts."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from cyclesight.operators import regimes
from cyclesight.operators.regimes import assign_regimes, fit_regimes
from cyclesight.spec import DEFAULT


def test_kmeans_recovers_regimes_in_lexicographic_order(spark):
    rng = np.random.default_rng(5)
    centres = [(35.0, 0.84, 100.0), (0.0, 0.0, 100.0), (20.0, 0.7, 60.0)]
    rows = []
    for i in range(600):
        c = centres[i % 3]
        rows.append(("A", 1, i, *(c[j] + rng.normal(scale=0.002) for j in range(3))))
    rows.append(("A", 1, 999, None, 0.0, 100.0))
    rows += [("B", 2, i, 5.0 + i * 1e-3, 0.1, 100.0) for i in range(20)]
    df = spark.createDataFrame(rows, "fleet_code string, unit_nr long, time_cycles long, setting_1 double, setting_2 double, setting_3 double")
    counts = spark.createDataFrame([("A", 3), ("B", 1)], "fleet_code string, k int")
    fitted = fit_regimes(df, counts).orderBy("fleet_code", "cond").collect()
    assert [(r.fleet_code, r.cond) for r in fitted] == [("A", 0), ("A", 1), ("A", 2), ("B", 0)]
    assert [round(r.setting_1) for r in fitted[:3]] == [0, 20, 35]
    assert [r.rows for r in fitted[:3]] == [200, 200, 200]
    out = {r.time_cycles: r.cond for r in assign_regimes(df.where("fleet_code = 'A'"), fit_regimes(df, counts), counts).collect()}
    assert out[1] == 0 and out[2] == 1 and out[0] == 2 and out[999] is None


def test_centres_are_means_of_all_rows_beyond_the_starting_sample(spark, monkeypatch):
    monkeypatch.setattr(regimes, "START_POINTS", 5)
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(c, 1.0, (300, 3)) for c in (0.0, 20.0)])
    rows = [("A", *p) for p in points.tolist()] + [("A", None, 1.0, 1.0), (None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "fleet_code string, setting_1 double, setting_2 double, setting_3 double")
    fitted = fit_regimes(df, spark.createDataFrame([("A", 2)], "fleet_code string, k int")).orderBy("cond").collect()
    assert [r.rows for r in fitted] == [300, 300]
    assert np.allclose([r[2:5] for r in fitted], [points[:300].mean(axis=0), points[300:].mean(axis=0)])
    assert fit_regimes(df.limit(0), spark.createDataFrame([("A", 2)], "fleet_code string, k int")).count() == 0


def test_fleets_with_one_regime_give_every_row_zero(spark):
    schema = "fleet_code string, unit_nr long, time_cycles long, setting_1 double, setting_2 double, setting_3 double"
    df = spark.createDataFrame([("B", 1, 1, None, 0.1, 100.0), ("B", 1, 2, None, None, None)], schema)
    counts = spark.createDataFrame([("B", 1)], "fleet_code string, k int")
    assert [r.cond for r in assign_regimes(df, fit_regimes(df, counts), counts).collect()] == [0, 0]


def test_starting_points_are_drawn_where_the_rows_are(spark):
    """No task sorts a fleet: the plan has no window, and the rows aren't shuffled."""
    from cyclesight.operators.regimes import START_POINTS, _start_points

    settings = [F.rand(i).alias(c) for i, c in enumerate(DEFAULT.settings)]
    points = spark.range(60_000).select(F.when(F.col("id") < 300, "small").otherwise("large").alias("fleet_code"), *settings)
    drawn = _start_points(points, DEFAULT, 42)
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Sort" not in plan
    sizes = {r["fleet_code"]: r["count"] for r in drawn.groupBy("fleet_code").count().collect()}
    assert sizes["small"] == 300 and abs(sizes["large"] - START_POINTS) < 300
