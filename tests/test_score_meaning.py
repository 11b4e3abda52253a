"""Calibrated scores, reasons for scores and the covariance distance, against direct computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclesight.functions.forest_math import explain_rows, grow_forest, score_rows
from cyclesight.jobs import models
from cyclesight.operators.calibration import calibrate_scores
from cyclesight.operators.covariance import covariance_scores
from cyclesight.operators.forest import isolation_forest


def _isotonic(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """By the max-min formula: the largest, over all lower ends, of the smallest mean up to any upper end."""
    levels = np.unique(scores)
    total = np.array([labels[scores == s].sum() for s in levels], float)
    rows = np.array([(scores == s).sum() for s in levels], float)
    mean = lambda a, b: total[a : b + 1].sum() / rows[a : b + 1].sum()
    n = len(levels)
    fitted = [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
    return np.array(fitted)[np.searchsorted(levels, scores)]


def test_calibration_is_isotonic_regression(spark, many_slices):
    rng = np.random.default_rng(5)
    score = rng.integers(0, 40, 600) / 8 - 1
    label = (rng.random(600) < (score + 1) / 6).astype(int)
    rows = pd.DataFrame({"forest": np.repeat(["a", "b", "c"], 200), "score": score, "label": label})
    rows.loc[rows.forest == "c", "label"] = 1
    odd = spark.createDataFrame([("a", None, 1), ("a", math.nan, 0)], "forest string, score double, label int")
    df = spark.createDataFrame(rows, "forest string, score double, label int").unionByName(odd).repartition(7)
    for batch in (10_000, 7):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        got = calibrate_scores(df, ["forest"]).toPandas()
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert len(got) == 600
        for forest, own in got.groupby("forest"):
            expected = _isotonic(own["score"].to_numpy(), own["label"].to_numpy())
            assert own["calibrated"].to_numpy() == pytest.approx(expected)
        assert (got.loc[got.forest == "c", "calibrated"] == 1).all()


def test_calibration_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "forest string, score double, label int, _extra int")
    out = calibrate_scores(empty, ["forest"])
    assert out.columns == ["forest", "score", "label", "_extra", "calibrated"] and out.isEmpty()


def test_covariance_scores_match_numpy(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(400, 3)) @ np.array([[2.0, 1, 0], [0, 1, 0], [0, 0, 0]])
    X[200:] += 50
    rows = pd.DataFrame(X, columns=list("xyz")).assign(g=np.repeat(["a", "b"], 200))
    rows = pd.concat([rows, pd.DataFrame({"x": [1.0], "y": [2.0], "z": [3.0], "g": ["one row"]})])
    got = covariance_scores(spark.createDataFrame(rows).repartition(5), "g", list("xyz")).toPandas()
    for g, own in got.groupby("g"):
        P = own[list("xyz")].to_numpy()
        S = (np.cov(P.T) if len(P) > 1 else 0) + 0.001 * np.eye(3)
        d = P - P.mean(axis=0)
        assert own["score"].to_numpy() == pytest.approx(np.einsum("ij,jk,ik->i", d, np.linalg.inv(S), d), rel=1e-6, abs=1e-9)


def test_contributions_add_up_and_find_the_odd_sensor():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(600, 6))
    X[:, 4:] = 7.0
    X[17, 2:4] = 60.0
    owners = np.array([0, 0, 1, 1, 2, 2])
    forest = grow_forest(X, 100, 256, 42)
    out = explain_rows(X, *forest, owners)
    assert (out[:, 0] == score_rows(X, *forest)).all()
    assert out[:, 2:].sum(axis=1) == pytest.approx(np.log2(out[:, 0] / out[:, 1]), abs=1e-9)
    assert (out[:, 4] == 0).all() and out[17, 2:].argmax() == 1
    assert out[17, 0] == out[:, 0].max()


@pytest.mark.parametrize("group_rows", [28_000, 500])
def test_explained_forests_keep_their_scores(spark, group_rows):
    rows = spark.range(2000).select(F.lit("g").alias("g"), "id", *[F.rand(i).alias(c) for i, c in enumerate("xyz")])
    plain = isolation_forest(rows, ["g"], list("xyz"), ["id"], group_rows=group_rows).toPandas().set_index("id")
    told = isolation_forest(rows, ["g"], list("xyz"), ["id"], group_rows=group_rows, owners=[0, 1, 1]).toPandas().set_index("id")
    assert told["score"].to_numpy() == pytest.approx(plain["score"].loc[told.index].to_numpy(), abs=1e-12)
    assert told["base_score"].nunique() == 1 and len(told["contributions"].iloc[0]) == 2


def test_alarms_are_explained(spark, data_root):
    got = models.anomaly_attribution(spark, str(data_root / "sf0.001")).toPandas()
    assert len(got)
    for row in got.itertuples():
        parts = {c["sensor"]: c["contribution"] for c in row.contributions}
        assert sum(parts.values()) == pytest.approx(math.log2(row.score / row.base_score), abs=1e-6)
        assert row.top_sensor == (max(parts, key=parts.get) if parts else None)
