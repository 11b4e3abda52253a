"""Nearest neighbours by inner product over low-dimensional projections.

After Sun et al. (2014), "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index". One extra coordinate gives all vectors the
same length, so that the largest inner product is the smallest distance. Gaussian
projections then keep distances in law: projected over true squared distance is
chi-square distributed, with as many degrees of freedom as projections.

The projected points form a kd-tree: the upper part deals them into cells, the
lower part is built where a cell is searched. A query takes tree leaves by projected
distance and verifies their vectors. It stops once the next leaf is so far that a
vector beyond it would be among the best only with a small chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclesight.llm.tables import stored

#: Vectors of a cell, on average; a cell is searched in one task.
CELL_ROWS = 16384
LEAF_ROWS = 128
#: Projected points that place the cells' borders; all points are indexed.
BORDER_SAMPLE = 10_000
PROJECTIONS = 12
#: Normal quantile of the stopping test: a neighbour is missed with a chance of about 1 %.
CONFIDENCE = 2.33

FOUND = "query_id long, vec_id long, score double"


def chi_square_bound(freedom: int, normal_quantile: float = CONFIDENCE) -> float:
    """Chi-square quantile by the Wilson-Hilferty approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + normal_quantile * sqrt(spread)) ** 3


def split_points(points: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Rows of the leaves of a kd-tree that halves the widest dimension until leaves are small."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        values = points[rows, np.ptp(points[rows], axis=0).argmax()]
        order = np.argpartition(values, len(rows) // 2)
        open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    gap = np.maximum(low[None] - points[:, None], 0) + np.maximum(points[:, None] - high[None], 0)
    return (gap * gap).sum(axis=2)


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Projection:
    """Projects vectors after the extra coordinate that makes them equally long."""

    def __init__(self, dimension: int, longest: float, seed: int = 42):
        self.longest = longest
        self.matrix = np.random.default_rng(seed).standard_normal((dimension + 1, PROJECTIONS))

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors * vectors).sum(axis=1), 0))
        return vectors @ self.matrix[:-1] + rest[:, None] * self.matrix[-1]

    def query(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.matrix[:-1]


def search_cell(queries: pa.Table, cell: pa.Table, projection: Projection, k: int) -> pa.Table:
    """Best ``k`` vectors of one cell for each query; a query's ``bound`` is a score it has reached elsewhere."""
    vectors, ids = _vectors(cell["embedding"]), cell["vec_id"].to_numpy()
    points = projection.stored(vectors)
    leaves = split_points(points, LEAF_ROWS)
    low, high = (np.array([f(points[x], axis=0) for x in leaves]) for f in (np.min, np.max))
    order = np.concatenate(leaves)
    vectors, ids = vectors[order], ids[order]
    ends = np.cumsum([len(x) for x in leaves]).tolist()
    starts = [0, *ends[:-1]]
    wanted, names = _vectors(queries["embedding"]), queries["query_id"].to_numpy()
    bounds = queries["bound"].to_numpy()
    limit = chi_square_bound(PROJECTIONS)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, name, bound, point in zip(wanted, names, bounds, projection.query(wanted), strict=True):
        distances = box_distance(point[None], low, high)[0]
        nearest = np.argsort(distances, kind="stable")
        length, reached = projection.longest**2 + q @ q, bound
        # Matrix products may differ from the exact sums in the last digits.
        slack = 1e-9 * length
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        for leaf, distance in zip(nearest.tolist(), distances[nearest].tolist(), strict=True):
            if distance > limit * max(length - 2 * reached, 0):
                break
            block = vectors[starts[leaf] : ends[leaf]]
            hopeful = np.flatnonzero(block @ q >= reached - slack)
            if not len(hopeful):
                continue
            own = ids[starts[leaf] + hopeful]
            hopeful, own = hopeful[own != name], own[own != name]
            scores = np.concatenate((best, (block[hopeful] * q).sum(axis=1)))
            found = np.concatenate((best_ids, own))
            order = np.lexsort((found, -scores))[:k]
            best_ids, best = found[order], scores[order]
            if len(best) == k:
                reached = max(bound, best[-1])
        out.append((np.full(len(best), name), best_ids, best))
    columns = [np.concatenate([x[i] for x in out]) for i in range(3)]
    return pa.table(dict(query_id=columns[0], vec_id=columns[1], score=columns[2]))


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows whose vectors are whole, finite and not zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & ~bad & some).distinct()


def _cells(points: np.ndarray, cells: int) -> list[tuple[int, float]]:
    """Borders of a balanced tree, node by node from the top: the dimension and its median."""
    depth = max(0, ceil(np.log2(cells)))
    nodes, borders = [np.arange(len(points))], []
    for at in range((1 << depth) - 1):
        rows = nodes[at]
        inside = points[rows] if len(rows) else np.zeros((1, points.shape[1]))
        dimension = int(np.ptp(inside, axis=0).argmax())
        border = float(np.median(inside[:, dimension]))
        borders.append((dimension, border))
        below = points[rows, dimension] < border
        nodes += [rows[below], rows[~below]]
    return borders


def _cell_of(points: np.ndarray, borders: list[tuple[int, float]]) -> np.ndarray:
    """Number of the cell that each point falls into."""
    dimensions = np.array([d for d, _ in borders], np.int64)
    values = np.array([b for _, b in borders])
    at = np.zeros(len(points), np.int64)
    for _ in range(len(borders).bit_length()):
        at = 2 * at + 1 + (points[np.arange(len(points)), dimensions[at]] >= values[at])
    return at - len(borders)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, except its own row.

    Args:
        vectors: ``vec_id`` and ``embedding`` (array of numbers).
        queries: rows of the same form. Of rows that repeat a vec_id the smallest vector counts.
        k: neighbours per query.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (inner product in
        double precision), nearest first, ties to the smaller vec_id. Each
        neighbour is found with a chance of about 99 %. Null and zero vectors
        and those with null or non-finite components take no part, nor do
        vectors whose length isn't the most common one. Repeated rows count once.
    """
    usable = _usable(vectors)
    dimension = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if dimension is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = dimension["d"]
    # No answer holds more than k copies of one vector besides the query's own.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    kept = usable.where(F.size("embedding") == size).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    kept = stored(kept, "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = kept.agg(F.count("*"), F.max(squares)).first()
    projection = Projection(size, sqrt(longest))

    share = max(1, rows // BORDER_SAMPLE)
    sample = kept.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).select("embedding").toArrow()
    borders = _cells(projection.stored(_vectors(sample["embedding"])), ceil(rows / CELL_ROWS)) if len(sample) else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = projection.stored(_vectors(batch.column(1)))
                columns = [pa.array(_cell_of(points, borders)), *batch.columns, pa.array(list(points), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "vec_id", "embedding", "point"])

    index = stored(
        kept.mapInArrow(place, "cell long, vec_id long, embedding array<double>, point array<double>"), "vector-cells"
    )
    edges = [f(F.col("point")[i]).alias(f"{n}{i}") for i in range(PROJECTIONS) for n, f in (("low", F.min), ("high", F.max))]
    boxes = index.groupBy("cell").agg(*edges).orderBy("cell").collect()
    numbers = np.array([b["cell"] for b in boxes])
    low, high = (np.array([[b[f"{n}{i}"] for i in range(PROJECTIONS)] for b in boxes]) for n in ("low", "high"))
    limit = chi_square_bound(PROJECTIONS)

    def route(first: bool):
        """Send queries to the nearest cell, or to all others that the stopping test leaves open."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                wanted, bound = _vectors(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)
                distances = box_distance(projection.query(wanted), low, high)
                nearest = np.arange(len(numbers)) == distances.argmin(axis=1)[:, None]
                far = (projection.longest**2 + (wanted * wanted).sum(axis=1) - 2 * bound).clip(0) * limit
                query, cell = np.nonzero(nearest if first else ~nearest & (~np.isfinite(bound) | (distances.T <= far)).T)
                columns = [pa.array(numbers[cell]), *(c.take(pa.array(query)) for c in batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "query_id", "embedding", "bound"])

        return run

    def search(sent: DataFrame) -> DataFrame:
        groups = sent.groupBy("cell").cogroup(index.select("cell", "vec_id", "embedding").groupBy("cell"))
        empty = pa.table(dict(query_id=pa.array([], pa.int64()), vec_id=pa.array([], pa.int64()), score=pa.array([], pa.float64())))
        return groups.applyInArrow(
            lambda q, cell: search_cell(q, cell, projection, k) if len(q) and len(cell) else empty, FOUND
        )

    asked = _usable(queries).where(F.size("embedding") == size).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
    routed = "cell long, query_id long, embedding array<double>, bound double"
    near = stored(search(asked.withColumn("bound", F.lit(float("-inf"))).mapInArrow(route(True), routed)), "near-cells")
    reached = near.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bound = F.when(F.col("n") >= k, F.col("least")).otherwise(float("-inf"))
    further = asked.join(reached, F.col("query_id") == F.col("id"), "left").select("query_id", "embedding", bound.alias("bound"))
    found = near.unionByName(search(further.mapInArrow(route(False), routed)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
