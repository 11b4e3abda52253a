"""Score-curve metrics: the worked example, edge cases and a brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclesight.operators import curve
from cyclesight.operators.approx import approx_prevalence_threshold, approx_roc_auc, count_below
from cyclesight.operators.prefix import running_totals


def _df(spark, pairs, key="f"):
    return spark.createDataFrame([(key, s, l) for s, l in pairs], "g string, score double, label int")


def test_worked_example_with_tie_at_threshold(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.4, 1), (0.1, 0)]
    m = curve.curve_metrics(curve.score_curve(_df(spark, pairs), ["g"]), ["g"]).first()
    assert m.auc == pytest.approx(11 / 18)
    assert m.ap == pytest.approx(0.7)
    assert m.threshold == 0.7 and m.k == 3 and m.flagged == 4
    assert m.precision == pytest.approx(0.5)
    assert m.recall == pytest.approx(2 / 3)
    assert m.f1 == pytest.approx(4 / 7)


def test_one_class_and_all_tied(spark):
    none_pos = curve.curve_metrics(curve.score_curve(_df(spark, [(0.3, 0), (0.5, 0)]), ["g"]), ["g"]).first()
    assert none_pos.auc is None and none_pos.ap == 0.0 and none_pos.threshold == 1.5
    assert none_pos.precision == 0.0 and none_pos.recall == 0.0 and none_pos.f1 == 0.0
    none_neg = curve.curve_metrics(curve.score_curve(_df(spark, [(0.3, 1), (0.5, 1)]), ["g"]), ["g"]).first()
    assert none_neg.auc is None and none_neg.ap == 1.0
    tied = curve.curve_metrics(curve.score_curve(_df(spark, [(0.5, 1), (0.5, 0), (0.5, 0)]), ["g"]), ["g"]).first()
    assert tied.auc == pytest.approx(0.5)
    assert tied.ap == pytest.approx(1 / 3)


def test_brute_force_with_many_slices(spark, many_slices):
    """Exact AUC against the pairwise count; small slices exercise the offsets."""
    rng = np.random.default_rng(3)
    scores = np.round(rng.normal(size=400), 1)
    labels = (rng.random(400) < 0.3).astype(int)
    df = _df(spark, list(zip(scores.tolist(), labels.tolist())))
    points = df.groupBy("g", "score").count()
    assert len({r[0] for r in running_totals(points, ["g"], "score", ["count"]).select(F.spark_partition_id()).collect()}) > 1
    m = curve.curve_metrics(curve.score_curve(df, ["g"]), ["g"]).first()
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    assert m.auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    order = np.argsort(-scores, kind="stable")
    k = int(labels.sum())
    assert m.threshold == scores[order][k - 1]


def test_approximations_stay_within_bounds(spark):
    rng = np.random.default_rng(4)
    scores = rng.normal(size=3000)
    labels = (scores + rng.normal(size=3000) > 1).astype(int)
    df = _df(spark, list(zip(scores.tolist(), labels.tolist())))
    exact = curve.curve_metrics(curve.score_curve(df, ["g"]), ["g"]).first()
    approx = approx_roc_auc(df, ["g"]).first()
    assert abs(approx.auc_approx - exact.auc) <= 0.005
    thr = approx_prevalence_threshold(df, ["g"]).first()
    desc = np.sort(scores)[::-1]
    rank = int(np.searchsorted(-desc, -thr.threshold, side="left")) + 1
    assert abs(rank - exact.k) <= 0.001 * len(scores) + 1


def test_missing_label_fails(spark):
    scores = spark.createDataFrame([(1, 0.5), (2, 0.7)], "row_id long, score double")
    labels = spark.createDataFrame([(1, 1)], "row_id long, label int")
    with pytest.raises(Exception, match="no label"):
        curve.join_labels(scores, labels, ["row_id"]).collect()


def test_running_totals_bring_the_sum_of_their_part(spark, many_slices):
    points = spark.range(60).select((F.col("id") % 2).alias("g"), "id", F.lit(2).alias("count"))
    rows = running_totals(points, ["g"], "id", ["count"], whole="all_").collect()
    assert {(r.g, r.all_count) for r in rows} == {(0, 60), (1, 60)} and len(rows) == 60
    assert {r.all_count for r in running_totals(points, [], "id", ["count"], whole="all_").collect()} == {120}


def test_bins_are_found_by_generated_code(spark):
    bounds = np.unique(np.random.default_rng(5).integers(0, 5000, 999)).astype(float)
    keys = [-1.0, *bounds[::97], *(bounds[::89] + 0.5), 1e9]
    df = spark.createDataFrame([(float(k), bounds.tolist()) for k in keys], "x double, b array<double>")
    found = count_below(df, "x", "b", "bin", 1000)
    assert [r.bin for r in found.select("bin").collect()] == np.searchsorted(bounds, keys).tolist()
    assert "lambda" not in found._jdf.queryExecution().executedPlan().toString()
