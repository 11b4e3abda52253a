"""Survival, as-of pairing and changes of level, against direct computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclesight.functions.segments import level_runs
from cyclesight.operators.asof import asof_join
from cyclesight.operators.change_points import sensor_change_points
from cyclesight.operators.survival import unit_survival
from cyclesight.spec import TelemetrySpec


def test_survival_counts_running_units_while_seen(spark):
    rng = np.random.default_rng(2)
    units = pd.DataFrame({"fleet": np.repeat(["a", "b"], 60), "cycle": rng.integers(1, 25, 120), "failed": rng.random(120) < 0.6})
    units.loc[units.fleet == "b", "failed"] = True
    got = unit_survival(spark.createDataFrame(units).repartition(4), ["fleet"]).toPandas().set_index(["fleet", "cycle"])
    for fleet, own in units.groupby("fleet"):
        share = 1.0
        for cycle in sorted(own.cycle[own.failed].unique()):
            at_risk, failures = (own.cycle >= cycle).sum(), (own.failed & (own.cycle == cycle)).sum()
            share *= 1 - failures / at_risk
            row = got.loc[(fleet, cycle)]
            assert (row.at_risk, row.failures) == (at_risk, failures)
            assert row.survival == pytest.approx(share)
            if fleet == "b":
                assert row.survival == pytest.approx((own.cycle > cycle).mean())
    assert len(got) == len(units[units.failed].drop_duplicates(["fleet", "cycle"]))


def test_asof_join_takes_the_last_record(spark, many_slices):
    rng = np.random.default_rng(4)
    day = dt.datetime(2026, 1, 1)
    at = [day + dt.timedelta(microseconds=int(x)) for x in rng.integers(0, 60, 300)]
    records = [(i, None if i % 11 == 0 else t, f"v{i}") for i, t in enumerate(at[:80])]
    rows = [(i, t) for i, t in enumerate(at[80:])] + [(900, None), (901, day - dt.timedelta(days=1))]
    left = spark.createDataFrame(rows, "id long, started timestamp")
    right = spark.createDataFrame(records, "doc long, written timestamp, value string")
    got = {r["id"]: (r["doc"], r["value"]) for r in asof_join(left, right, "started", "written", "doc").collect()}
    for i, t in rows:
        known = [(w, d, v) for d, w, v in records if t and w and w <= t]
        assert got[i] == (max(known)[1:] if known else (None, None))
    keyed = asof_join(left.withColumn("k", F.col("id") % 2), right.withColumn("k", F.col("doc") % 2), "started", "written", "doc", ["k"])
    for r in keyed.collect():
        known = [(w, d) for d, w, v in records if r["started"] and w and w <= r["started"] and d % 2 == r["k"]]
        assert r["doc"] == (max(known)[1] if known else None)
    assert asof_join(left.limit(0), right.limit(0), "started", "written", "doc").isEmpty()


def _total(course: np.ndarray, begins: list[int], penalty: float) -> float:
    return sum(((run - run.mean()) ** 2).sum() for run in np.split(course, begins[1:])) + penalty * (len(begins) - 1)


def test_runs_are_the_best_ones():
    rng = np.random.default_rng(6)
    for n in (5, 6, 23, 40):
        courses = rng.normal(size=(6, n)) + np.where(np.arange(n) > n // 2, 2.0, 0.0)
        courses[0] = 3.5
        found = level_runs(courses, 3, 2.0)
        assert found[0] == [0]
        for course, begins in zip(courses, found):
            assert min(np.diff([*begins, n])) >= 3
            best = {0: -2.0}
            for end in range(3, n + 1):
                tried = [best[a] + ((course[a:end] - course[a:end].mean()) ** 2).sum() + 2.0 for a in best if end - a >= 3]
                best[end] = min(tried)
            assert _total(course, begins, 2.0) == pytest.approx(best[n])


def test_changes_are_dated(spark):
    spec = TelemetrySpec(settings=(), sensors=("x", "y"))
    cycles = [c for c in range(1, 101) if c % 10]
    rows = [("f", 1, c, 0.0 if c < 50 else 9.0, math.nan if c % 2 else 1.0) for c in cycles] + [("f", 1, 60, math.inf, None), ("f", 2, 1, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "fleet_code string, unit_nr long, time_cycles long, x double, y double").repartition(3)
    got = sensor_change_points(df, spec=spec).collect()
    assert [tuple(r) for r in got] == [("f", 1, "x", 51, 0.0, 5.0)]
