"""Centroid clustering of vectors, exact in whole numbers, with distances pruned by pivots.

Hetland (2009), "Ptolemaic Indexing": for a vector x, a centroid c and two pivots p and q,
Ptolemy's inequality gives |x-c| * |p-q| >= | |x-p| * |c-q| - |x-q| * |c-p| |. The starting
centroids are the pivots. Their distances to all vectors are worked out once and stored with
the vectors, so a later round only measures the few centroids that the bound leaves open.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclesight.llm.tables import stored

#: Components are measured in steps of 1 / STEPS.
STEPS = 256
#: Largest component in size; up to here squared distances of 64 components fit into 64 bits.
LARGEST = 2.0**19
#: Fixed pivot pairs tried for each centroid.
PAIRS = 3
#: Share by which a stored pivot distance (32 bits) may be off, with room to spare.
ROUNDING = 2.0**-22


def squared_distance(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered rows to one centre."""
    gap = points - centre
    return np.einsum("ij,ij->i", gap, gap)


@dataclass(frozen=True)
class Pivots:
    """Fixed points, and for each its partners: the pivots farthest from it."""

    points: np.ndarray
    apart: np.ndarray
    partners: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Pivots:
        apart = np.sqrt(np.array([squared_distance(points, p) for p in points], np.float64))
        return cls(points, apart, np.argsort(-apart, axis=1, kind="stable")[:, :PAIRS])

    def distances(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squared_distance(points, p) for p in self.points], axis=1))

    def bounds(self, far: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Least possible distance of every row to every centre.

        ``far`` holds the rows' distances to all pivots. Centre i is bounded over the
        pairs of pivot i, from which it started.
        """
        reach = self.distances(centres)
        out = np.zeros((len(far), len(centres)))
        for i in range(len(centres)):
            for j in self.partners[i]:
                if self.apart[i, j]:
                    one, other = far[:, i] * reach[i, j], far[:, j] * reach[i, i]
                    least = (np.abs(one - other) - ROUNDING * (one + other)) / self.apart[i, j]
                    np.maximum(out[:, i], least, out=out[:, i])
        return out


def nearest_centre(points: np.ndarray, far: np.ndarray, centres: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Number of and exact squared distance to each row's nearest centre, ties to the smaller number."""
    bounds = pivots.bounds(far, centres)
    number = bounds.argmin(axis=1)
    gap = points - centres[number]
    best = np.einsum("ij,ij->i", gap, gap)
    for i, centre in enumerate(centres):
        open_ = np.flatnonzero((bounds[:, i] <= np.sqrt(best) * (1 + ROUNDING)) & (number != i))
        distance = squared_distance(points[open_], centre)
        nearer = (distance < best[open_]) | ((distance == best[open_]) & (i < number[open_]))
        number[open_[nearer]], best[open_[nearer]] = i, distance[nearer]
    return number, best


def _matrix(column: pa.Array, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimension: int = 64, seed: int = 2) -> DataFrame:
    """Cluster vectors around ``k`` centroids by squared Euclidean distance.

    The ``k`` vectors with the smallest hash of seed and vec_id are the starting centroids.
    Each round assigns every vector to its nearest centroid, then moves each centroid to the
    mean of its vectors, rounded down. Sums are whole numbers, so the result doesn't
    depend on how rows are spread over tasks. Only sums per centroid reach Spark's driver.

    Args:
        vectors: ``vec_id`` and ``embedding`` (array of numbers).
        k: centroids; with fewer vectors, every vector starts one.

    Returns:
        ``vec_id``, ``cluster``, ``distance`` (squared, in steps of 1/256), ``cluster_inertia``,
        ``inertia`` and ``centroid_sha256``, one row for each vector that takes part. Vectors of
        another length, with null or non-finite components or with one beyond 524,288 in
        size take no part. Repeated rows count as often as they stand there. Columns of other
        names are ignored. A centroid that loses all its vectors stays where it is.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") == dimension) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * STEPS).cast("int"))
    kept = vectors.where(usable).select("vec_id", steps.alias("steps"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = kept.orderBy(order, "steps").limit(k).collect()
    if not start:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centres = np.array([r["steps"] for r in start], np.int64)
    pivots = Pivots.of(centres)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = pivots.distances(_matrix(batch.column(1), np.int64)).astype(np.float32)
                columns = [*batch.columns, pa.array(list(far), pa.list_(pa.float32()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "steps", "far"])

    points = stored(kept.mapInArrow(measure, "vec_id long, steps array<int>, far array<float>"), "pivot-distances")

    def placed(batch: pa.RecordBatch, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = _matrix(batch.column("steps"), np.int64)
        return rows, *nearest_centre(rows, _matrix(batch.column("far"), np.float64), around, pivots)

    def moved(around: np.ndarray) -> np.ndarray:
        """The centroids after one round."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros_like(around), np.zeros(len(around), np.int64)
            for batch in batches:
                if len(batch):
                    rows, number, _ = placed(batch, around)
                    np.add.at(totals, number, rows)
                    counts += np.bincount(number, minlength=len(around))
            seen = np.flatnonzero(counts)
            columns = [pa.array(seen), pa.array(counts[seen]), pa.array(list(totals[seen]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "totals"])

        sums = [F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(dimension)]
        parts = points.mapInArrow(add, "cluster long, n long, totals array<long>")
        out = around.copy()
        for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():
            out[cluster] = [int(x) // n for x in total]
        return out

    for _ in range(rounds):
        centres = moved(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, number, distance = placed(batch, centres)
                columns = [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    facts = [(c, part, sum(inertia.values()), names[c]) for c, part in inertia.items()]
    # One row per centroid.
    summary = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
