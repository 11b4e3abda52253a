"""Connected components of a link table by alternating star contraction.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): every
round points each node's neighbours at the smallest node it knows, first the
larger neighbours, then the smaller ones, until the links form stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclesight.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _smallest_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = _smallest_neighbour(links)
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v")))


def _state(links: DataFrame) -> tuple:
    """Two moments of the link set; equal before and after a round once it is stable."""
    mixed = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.sum(mixed.cast("decimal(38,0)")), F.bit_xor(mixed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    Args:
        links: two long columns ``u`` and ``v``; direction, repeats, links from
            a node to itself and null ends don't matter.

    Returns:
        ``node``, ``component``: one row for every node that is linked to a
        smaller one. Nodes that are missing are the smallest of their component
        or have no link. An empty table gives an empty table.
    """
    oriented = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    current = stored(oriented.distinct(), "links")
    state = _state(current)
    while state[0]:
        contracted = _small_star(_large_star(current).distinct()).distinct()
        current = stored(contracted, "links")
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
