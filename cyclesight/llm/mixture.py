"""Temperature mixing of sources.

Each source's share of all tokens is raised to an exponent and the results are
scaled to weights. Exponent 1 keeps the shares, 0 makes all sources equal, and
above 1 large sources gain. The exponent is found by bisection: the weights reach
a target entropy, unless a source would then be repeated too often.

The weights are realised as passes over permuted blocks. In every pass a hash
deals a source's documents into blocks, in a new order each time. Whole passes
are taken as they are. The last one stops at the block that fills the budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclesight.llm.tables import stored

#: Blocks of a pass; a source's budget is met to within one of them.
BLOCKS = 1 << 16


def _weights(tokens: np.ndarray, exponent: float) -> np.ndarray:
    """Shares raised to the exponent and scaled to sum 1."""
    powered = np.exp(exponent * np.log(tokens / tokens.max()))
    return powered / powered.sum()


def _passes(tokens: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Passes over each source in the smallest mixture that holds every document at least once."""
    wanted = weights / tokens
    return wanted / wanted.min()


def temperature(tokens: np.ndarray, entropy: float, most_passes: float) -> float:
    """Exponent at which the weights reach a share ``entropy`` of the largest
    possible entropy, or the nearest to it that ``most_passes`` allows.

    It is above 1 if the sources' own shares are more even than that. Sources
    of exactly equal size have equal weights at any exponent, and get 1.
    """

    def too_even(exponent: float) -> bool:
        w = _weights(tokens, exponent)
        seen = w[w > 0]
        return bool(-(seen * np.log(seen)).sum() / max(np.log(len(w)), 1e-12) > entropy)

    def too_flat(exponent: float) -> bool:
        return too_even(exponent) or bool(_passes(tokens, _weights(tokens, exponent)).max() > most_passes)

    low, high, beyond = 0.0, 1.0, too_flat
    if not too_flat(low):
        return low
    if too_even(high):
        range_of_sizes = -np.log(tokens.min() / tokens.max())
        if not range_of_sizes:
            return high
        # Here the largest source is repeated as often as allowed.
        low, high, beyond = high, high + np.log(most_passes) / range_of_sizes, too_even
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if beyond(middle) else (low, middle)
    return float(high)


def token_count(text: Column) -> Column:
    """Words between white space, plus one for the document's end."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    return (F.size(words) + 1).cast("long")


def mix_sources(docs: DataFrame, entropy: float = 0.9, most_passes: float = 4.0, seed: int = 42) -> DataFrame:
    """Repeat documents so that sources reach their mixing weights; none is dropped.

    Args:
        docs: ``doc_id``, ``text`` and ``source``, with any other columns. Tokens
            are words between white space, plus one for the document's end.
        entropy: target entropy of the weights, as a share of the largest possible.
        most_passes: how often a document may be repeated at most.
        seed: another seed gives other permutations.

    Returns:
        ``doc`` (the input row as a struct), ``pass`` from 0, ``weight`` of its source and
        ``mix_order`` from 0 to 1. Read in mix_order, every stretch holds the
        sources by weight. Each document is there once or more. A null source
        is a source of its own; a null text has one token. An empty table gives
        no rows.
    """
    sized = stored(docs.select("doc_id", "source", token_count(F.col("text")).alias("tokens")), "source-tokens")
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").collect()
    tokens = np.array([r["tokens"] for r in totals], float)
    weights = _weights(tokens, temperature(tokens, entropy, most_passes)) if len(tokens) else tokens
    passes = np.round(_passes(tokens, weights), 9) if len(tokens) else tokens
    # One row per source, made here, so broadcasting it adds no new bound.
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        [
            (None if r["source"] is None else str(r["source"]), float(w), float(p), float(r["tokens"] * (p % 1)))
            for r, w, p in zip(totals, weights, passes, strict=True)
        ],
        "mix_source string, weight double, passes double, last_budget double",
    ))

    def dealt(rows: DataFrame, source: str, doc_id: str) -> DataFrame:
        """A row for each document and pass, with its block in that pass."""
        return (
            rows.join(plan, F.col(source).cast("string").eqNullSafe(F.col("mix_source")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
            .withColumn("place", F.pmod(F.xxhash64(F.col(doc_id), F.col("pass"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40))
            .withColumn("block", F.floor(F.col("place") * BLOCKS))
        )

    before = Window.partitionBy("mix_source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_blocks = (
        dealt(sized, "source", "doc_id")
        .where("pass = floor(passes)")
        .groupBy("mix_source", "block", "last_budget")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("taken", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .where("taken < last_budget")
        .groupBy(F.col("mix_source").alias("cut_source"))
        .agg(F.max("block").alias("last_block"))
    )
    return (
        dealt(docs.select(F.struct("*").alias("doc")), "doc.source", "doc.doc_id")
        .join(F.broadcast(last_blocks), F.col("mix_source").eqNullSafe(F.col("cut_source")), "left")
        .where("pass < floor(passes) or block <= last_block")
        .select("doc", "pass", "weight", F.least(F.lit(1.0), (F.col("pass") + F.col("place")) / F.col("passes")).alias("mix_order"))
    )


def mixed_occurrences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``pass``, ``weight`` and ``mix_order`` of every use of a document."""
    return mix_sources(docs).select("doc.doc_id", "doc.source", "pass", "weight", "mix_order")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, repeated and ordered as the mixture asks for.

    Documents without an id share their places, so the text orders them.
    """
    return mix_sources(docs).orderBy("mix_order", F.xxhash64("doc.text")).select("doc.*")
