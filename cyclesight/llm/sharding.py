"""Assignment of documents to shards by a tree of weighted hash draws.

Shards hang in racks and racks in regions. Every document draws a waiting time for
each region: exponential, with the region's weight as its rate, from a hash of doc_id
and region. The shortest wins. It then draws among the racks of that region, and among
the shards of that rack.

A draw depends on its own branch only, and a branch weighs as much as the shards below
it. So if weight moves inside a rack, no document leaves or enters that rack; if a
branch grows, documents only move into it.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclesight.llm.tables import stored

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2
#: Documents numbered together; the blocks' offsets are summed apart.
BLOCK_ROWS = 4096


def _tree(shards: int) -> list[list[list[int]]]:
    """Regions of racks of shards."""
    racks = [list(range(s, min(s + SHARDS_PER_RACK, shards))) for s in range(0, shards, SHARDS_PER_RACK)]
    return [racks[r : r + RACKS_PER_REGION] for r in range(0, len(racks), RACKS_PER_REGION)]


def _leaves(node: int | list) -> list[int]:
    return [node] if isinstance(node, int) else [s for child in node for s in _leaves(child)]


def _waiting(child: int | list, weights: list[float], level: int) -> Column:
    """The document's waiting time for one branch, which is named by its level and its first shard."""
    mixed = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(level), F.lit(_leaves(child)[0])), 11)
    return -F.log((mixed + 0.5) / 2.0**53) / F.lit(float(sum(weights[s] for s in _leaves(child))))


def _descend(node: int | list, weights: list[float], level: int = 0) -> Column:
    """The shard that a document reaches from ``node``, always taking the branch with the shortest time."""
    if isinstance(node, int):
        return F.lit(node)
    branches = [F.struct(_waiting(x, weights, level).alias("time"), _descend(x, weights, level + 1).alias("shard")) for x in node]
    return F.array_min(F.array(*branches))["shard"]


def shard_documents(docs: DataFrame, shards: int = 8, weights: list[float] | None = None) -> DataFrame:
    """Place every document in a shard and number the documents of each shard.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        shards: number of shards.
        weights: relative capacity of each shard; equal by default.

    Returns:
        One row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one),
        ``text_crc32``, ``law`` (``key``: doc_id and shards alone decide),
        ``shard``, ``slot`` (without gaps from 0 in each shard) and
        ``grown_shard``, the place with one more shard of mean weight, which opens a
        region of its own and so takes documents only into itself. A null
        text counts as empty. Rows with equal doc_id share a shard, in
        separate slots; a null doc_id is a value like any other.
    """
    weights = [float(w) for w in weights or [1.0] * shards]
    tree, grown = _tree(shards), [*weights, sum(weights) / len(weights)]
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    shard, grown_shard = _descend(tree, weights), _descend([*tree, [[shards]]], grown)
    placed = stored(sized.select("*", shard.alias("shard"), grown_shard.alias("grown_shard")), "shards")
    blocks = max(1, ceil(placed.count() / shards / BLOCK_ROWS))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("key").alias("law"),
            "shard",
            (F.col("offset") + F.col("place")).cast("long").alias("slot"),
            "grown_shard",
        )
    )
