"""Main text of web pages.

Gradient-boosted trees give every element of a page the chance that it belongs to the
main text. Decoding then picks the best set of elements in which nothing is kept
inside a dropped element, so that a page never contradicts itself.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclesight.llm.page_layouts import example_page, labels
from cyclesight.llm.page_nodes import describe, parse_page

#: Example pages for training; this bounds the training set.
EXAMPLE_PAGES = 500
ROUNDS = 20
DEPTH = 5


class BoostedTrees:
    """Trees as arrays, so that a task can score many elements at once."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]], weights: list[float]):
        self.trees = [tuple(np.array(column) for column in zip(*tree, strict=True)) for tree in trees]
        self.weights = weights

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Half the log-odds of the positive class."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                inner = left[at] > 0
                below = rows[every, feature[at]] <= threshold[at]
                at = np.where(inner, np.where(below, left[at], right[at]), at)
            total += weight * value[at]
        return total


def train_page_trees(spark: SparkSession, pages: int = EXAMPLE_PAGES, seed: int = 42) -> BoostedTrees:
    """Fit boosted trees to the elements of ``pages`` labelled example pages."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        source = example_page(rng)
        for numbers, main in zip(describe(parse_page(source))[1:], labels(source), strict=True):
            rows.append((Vectors.dense(numbers), float(main)))
    examples = spark.createDataFrame(rows, ["features", "label"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=DEPTH, stepSize=0.3, seed=seed).fit(examples)
    examples.unpersist()
    return BoostedTrees([_flat(tree._call_java("rootNode")) for tree in model.trees], list(model.treeWeights))


def _flat(root) -> list[tuple[int, float, int, int, float]]:
    """A tree's nodes as feature, threshold, left, right and value; leaves have no left."""
    nodes, out = [root], []
    while len(out) < len(nodes):
        node = nodes[len(out)]
        if node.getClass().getSimpleName() == "InternalNode":
            out.append((node.split().featureIndex(), node.split().threshold(), len(nodes), len(nodes) + 1, 0.0))
            nodes += [node.leftChild(), node.rightChild()]
        else:
            out.append((0, 0.0, 0, 0, node.prediction()))
    return out


def decode(margin: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Elements of the most likely selection in which every kept element's parent is kept."""
    gain = margin.astype(float).copy()
    for node in range(len(gain) - 1, 0, -1):
        if gain[node] > 0:
            gain[parents[node]] += gain[node]
    kept = np.zeros(len(gain), bool)
    kept[0] = True
    for node in range(1, len(gain)):
        kept[node] = kept[parents[node]] and gain[node] > 0
    return kept


def main_text(trees: BoostedTrees, source: Column) -> Column:
    """Main text of an HTML column; a page without any, or a null one, gives an empty text."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for first in range(0, len(column), 500):
            pages = [parse_page(x.as_py() or "") for x in column[first : first + 500]]
            margins = trees.margin(np.concatenate([describe(p) for p in pages]))
            ends = np.cumsum([len(p.tags) for p in pages])
            for page, margin in zip(pages, np.split(margins, ends[:-1]), strict=True):
                out.append(page.text(decode(margin, np.array(page.parents))))
        return pa.array(out, pa.string())

    return extract(source.cast("string"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    Args:
        pages: ``page_id``, ``url`` and ``html``; other columns are ignored.

    Returns:
        One row per input row: ``page_id``, ``url``, ``text`` (blocks in page
        order, joined by an empty line) and ``n_chars`` (its code points). Null
        or empty pages, and pages without a main text, have an empty text.
    """
    trees = train_page_trees(pages.sparkSession)
    found = pages.select("page_id", "url", main_text(trees, F.col("html")).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").alias("n_chars"))
