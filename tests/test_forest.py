"""Isolation forest: the laws every scoring path must obey."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclesight.functions.forest_math import average_path_length, grow_forest, score_rows
from cyclesight.operators import forest as forest_mod
from cyclesight.operators.forest import isolation_forest

FEATS = ["a", "b", "c"]


def _frame(spark, rows, parts=3):
    return spark.createDataFrame(rows, "g string, k long, a double, b double, c double").repartition(parts)


def _scores(df, **kw):
    out = isolation_forest(df, ["g"], FEATS, ["g", "k"], **kw)
    return {(r.g, r.k): r.score for r in out.collect()}


def test_average_path_length():
    assert average_path_length([1])[0] == 0.0
    assert average_path_length([2])[0] == 1.0
    assert average_path_length([256])[0] == pytest.approx(10.244770920116851, rel=1e-12)


def test_kernel_one_row_and_identical_rows_score_half():
    X = np.array([[1.0, 2.0]])
    f, t, l, psi = grow_forest(X, 10, 256, 42)
    assert score_rows(X, f, t, l, psi)[0] == 0.5
    X = np.ones((50, 3))
    f, t, l, psi = grow_forest(X, 10, 256, 42)
    assert np.allclose(score_rows(X, f, t, l, psi), 0.5)


def test_group_laws_and_outlier(spark):
    rng = np.random.default_rng(0)
    rows = []
    for g, n in (("one", 1), ("two", 2), ("full", 256), ("over", 257), ("same", 40)):
        for k in range(n):
            v = (5.0, 5.0, 5.0) if g == "same" else tuple(float(x) for x in rng.normal(size=3))
            rows.append((g, k, *v))
    rows.append(("over", 999, 40.0, -40.0, 40.0))
    scores = _scores(_frame(spark, rows))
    assert len(scores) == len(rows)
    assert all(0 < s <= 1 for s in scores.values())
    assert scores[("one", 0)] == 0.5
    assert all(scores[("same", k)] == 0.5 for k in range(40))
    over = sorted(((s, k) for (g, k), s in scores.items() if g == "over"), reverse=True)
    assert over[0][1] == 999


def test_identical_rows_score_equally_and_order_does_not_matter(spark):
    rng = np.random.default_rng(1)
    rows = [("x", k, *map(float, rng.normal(size=3))) for k in range(300)]
    rows += [("x", 1000 + k, 0.5, 0.5, 0.5) for k in range(5)]
    a = _scores(_frame(spark, rows, 1))
    b = _scores(_frame(spark, list(reversed(rows)), 7))
    assert a == b
    assert len({a[("x", 1000 + k)] for k in range(5)}) == 1


def test_large_group_paths_agree(spark, monkeypatch):
    """Broadcast and salted scoring of large groups apply the same trees, so
    they give the same scores."""
    rng = np.random.default_rng(2)
    rows = [(g, k, *map(float, rng.normal(size=3))) for g in ("p", "q") for k in range(600)]
    rows.append(("p", 5000, 9.0, 9.0, -9.0))
    df = _frame(spark, rows, 4)
    broadcast = _scores(df, n_trees=20, group_rows=300)
    monkeypatch.setattr(forest_mod, "MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(forest_mod, "ROWS_PER_SCORE_TASK", 100)
    salted = _scores(df, n_trees=20, group_rows=300)
    assert broadcast.keys() == salted.keys()
    assert all(broadcast[k] == pytest.approx(salted[k], abs=1e-12) for k in broadcast)
    top = max((s, k) for (g, k), s in broadcast.items() if g == "p")
    assert top[1] == 5000
    again = _scores(_frame(spark, list(reversed(rows)), 2), n_trees=20, group_rows=300)
    assert again == broadcast


def test_small_and_large_groups_together(spark):
    rng = np.random.default_rng(3)
    rows = [("big", k, *map(float, rng.normal(size=3))) for k in range(700)]
    rows += [("small", k, *map(float, rng.normal(size=3))) for k in range(90)]
    together = _scores(_frame(spark, rows), n_trees=20, group_rows=300)
    alone = _scores(_frame(spark, rows[700:]), n_trees=20, group_rows=300)
    assert len(together) == len(rows)
    assert {k: s for k, s in together.items() if k[0] == "small"} == alone


def test_copies_of_a_row_enter_trees_by_their_number(spark):
    rng = np.random.default_rng(4)
    same = [("same", 1, 5.0, 5.0, 5.0)] * 2000
    assert set(_scores(_frame(spark, same), n_trees=20, group_rows=500).values()) == {0.5}
    half = [("half", 1, 5.0, 5.0, 5.0)] * 2000 + [("half", k, *map(float, rng.normal(size=3))) for k in range(2000)]
    big = _frame(spark, half).withColumn("_m", F.lit(4000)).withColumn("_u", forest_mod.uniform_hash("g", *FEATS))
    draws = forest_mod._tree_draws(big, ["g"], FEATS, 20, 256, 42)
    per_tree = draws.groupBy("_tree").agg(F.count("*").alias("n"), F.avg((F.col("a") == 5.0).cast("int")).alias("copies")).collect()
    assert len(per_tree) == 20
    assert all(r.n >= 200 and 0.35 < r.copies < 0.65 for r in per_tree)


def test_forest_plan_has_no_driver_collect_in_fast_path(spark):
    rows = [("x", k, float(k), 1.0, 2.0) for k in range(20)]
    out = isolation_forest(_frame(spark, rows), ["g"], FEATS, ["g", "k"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Exchange hashpartitioning(g" in plan
    assert out.where(F.col("score").isNull()).count() == 0


def test_broadcast_scoring_does_not_shuffle_rows(spark):
    rng = np.random.default_rng(9)
    rows = [(g, k, *map(float, rng.normal(size=3))) for g in ("p", "q") for k in range(500)]
    out = isolation_forest(_frame(spark, rows, 3), ["g"], FEATS, ["g", "k"], n_trees=10, group_rows=200)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "Exchange" not in plan
    assert out.count() == len(rows)


@pytest.mark.parametrize("size", [27_000, 29_000, 33_000])
def test_trees_draw_without_replacement(spark, size):
    big = spark.range(size).select(F.lit("g").alias("g"), *[F.rand(i).alias(c) for i, c in enumerate(FEATS)])
    big = big.withColumn("_m", F.lit(size)).withColumn("_u", forest_mod.uniform_hash("g", *FEATS))
    draws = forest_mod._tree_draws(big, ["g"], FEATS, 100, 256, 42)
    assert draws.groupBy("_tree", *FEATS).count().where("count > 1").isEmpty()
    per_tree = draws.groupBy("_tree").count().collect()
    assert len(per_tree) == 100 and all(256 <= r["count"] < 550 for r in per_tree)


def test_thresholds_lie_between_the_largest_doubles():
    X = np.array([[-1.7976931348623157e308], [1.7976931348623157e308], *[[float(i)] for i in range(50)]])
    _, threshold, _, _ = grow_forest(X, 1000, 256, 1)
    assert np.isfinite(threshold).all()
    assert 0.4 < (threshold[:, 0] < 0).mean() < 0.6


def test_prepared_features_are_stored_for_drawn_rows_only(spark, monkeypatch):
    rng = np.random.default_rng(5)
    df = _frame(spark, [("x", k, *map(float, rng.normal(size=3))) for k in range(4000)])
    stored = []
    monkeypatch.setattr(forest_mod, "cut_lineage", lambda df, store=forest_mod.cut_lineage: stored.append(store(df)) or stored[-1])

    def prepare(rows):
        return rows.select("g", "k", F.array("a", "b", "c").alias("features"))

    given = {"n_trees": 2, "group_rows": 300}
    found = isolation_forest(df, ["g"], "features", ["g", "k"], prepare=prepare, **given).collect()
    with_features = [t.where(F.col("_x").isNotNull()).count() for t in stored if "_x" in t.columns]
    assert with_features and max(with_features) < 1500
    assert {(r.g, r.k): r.score for r in found} == _scores(df, **given)
