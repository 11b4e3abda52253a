"""Clustering against plain Lloyd steps over all distances, and odd rows."""

import hashlib

import numpy as np

from cyclesight.llm.clusters import Pivots, cluster_vectors, nearest_centre

VECTORS = "vec_id long, embedding array<float>"


def plain_clusters(rows, k, rounds, seed=2):
    """Cluster, distance and centroid digest of each row, by measuring every distance."""
    points = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows]
    points.sort(key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(p) for _, p in points[:k]]

    def place():
        for i, p in points:
            distances = [sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centres]
            yield i, p, distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        groups = {}
        for _, p, c, _ in place():
            groups.setdefault(c, []).append(p)
        for c, members in groups.items():
            centres[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, digests[c]) for i, _, c, d in place())


def test_equals_lloyd_steps_over_all_distances(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 8)) * 3
    rows = [(i, (middles[i % 6] + rng.normal(size=8)).tolist()) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 440)]  # copies, so that distances tie
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(7), k=9, rounds=4, dimension=8).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == plain_clusters(rows, 9, 4)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)


def test_bounds_never_exceed_distances_and_prune():
    rng = np.random.default_rng(6)
    start = rng.integers(-900, 900, (12, 16))
    points = start[rng.integers(0, 12, 3000)] + rng.integers(-90, 90, (3000, 16))
    centres = start + rng.integers(-40, 40, start.shape)
    pivots = Pivots.of(start)
    far = pivots.distances(points).astype(np.float32).astype(np.float64)
    true = np.sqrt(((points[:, None] - centres[None]) ** 2).sum(axis=2))
    bounds = pivots.bounds(far, centres)
    assert (bounds <= true).all()
    assert (bounds > true.min(axis=1)[:, None]).mean() > 0.8
    number, distance = nearest_centre(points, far, centres, pivots)
    assert (number == true.argmin(axis=1)).all() and (distance == np.rint(true.min(axis=1) ** 2)).all()


def test_odd_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-0.001, 0.5]),
        (None, [3.0, 3.0]),
        (4, None),
        (5, [1.0]),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("inf"), 1.0]),
        (9, [1e30, 1.0]),
    ]
    odd = spark.createDataFrame(rows, VECTORS).selectExpr("*", "'x' as cluster", "'y' as steps", "'z' as distance")
    found = cluster_vectors(odd, k=40, rounds=2, dimension=2).collect()
    assert sorted(str(r.vec_id) for r in found) == ["1", "1", "2", "None"]
    assert {r.distance for r in found} == {0}
    assert cluster_vectors(odd.limit(0), dimension=2).count() == 0
