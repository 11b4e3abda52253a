"""Nearest neighbours: recall against brute force, ties and odd vectors."""

import numpy as np
import pytest

from cyclesight.llm import neighbours
from cyclesight.llm.neighbours import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, label int"


def slow_neighbours(ids, vectors, query, k):
    scores = vectors @ vectors[ids == query][0]
    scores[ids == query] = -np.inf
    best = np.lexsort((ids, -scores))[:k]
    return list(zip(ids[best].tolist(), scores[best].tolist(), strict=True))


@pytest.mark.parametrize("cell_rows", [neighbours.CELL_ROWS, 300])
def test_recall(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((20, 24))
    vectors = (centres[rng.integers(0, 20, 2000)] + 0.3 * rng.standard_normal((2000, 24))).astype(np.float32)
    ids = np.arange(2000)
    table = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, vectors, strict=True)], VECTORS)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 2000, 20):
        expected = slow_neighbours(ids, vectors.astype(float), query, 20)
        got = [found[query][rank] for rank in range(1, 21)]
        assert got == sorted(got, key=lambda x: (-x[1], x[0]))
        hits += len({i for i, _ in got} & {i for i, _ in expected})
        exact = vectors.astype(float)[[i for i, _ in got]] @ vectors.astype(float)[query]
        assert np.allclose([s for _, s in got], exact, atol=1e-12)
    assert hits >= 0.95 * 20 * 100


def test_odd_vectors(spark):
    same = [1.0, 2.0]
    rows = [(i, same, 0) for i in range(40)] + [(3, same, 0)]
    rows += [(50, None, 0), (51, [], 0), (52, [0.0, 0.0], 0), (53, [1.0, None], 0), (54, [float("nan"), 1.0], 0)]
    rows += [(55, [float("inf"), 1.0], 0), (56, [1.0, 1.0, 1.0], 0), (60, [-1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, VECTORS)
    found = nearest_neighbours(table, table.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == [1, 2, 3, 4, 5]
    assert [r.vec_id for r in found if r.query_id == 10] == [0, 1, 2, 3, 4]
    assert {r.query_id for r in found} == {0, 10, 20, 30, 60}
    few = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0)], VECTORS)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 2.0)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
