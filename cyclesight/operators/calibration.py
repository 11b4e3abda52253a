"""Anomaly scores of separate forests turned into comparable chances.

Within each forest the chance is the non-decreasing function of the score that lies
nearest to the labels (isotonic regression). It is found by pooling adjacent violators:
neighbouring scores are merged while the lower one has the larger share of positives.

Pooling may start anywhere, so every task first pools the stretches of scores it holds.
What is left of a stretch are blocks with rising shares, a small part of its scores.
Only these blocks are merged per forest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage
from .curve import scored_rows


def pool_violators(positives: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where each block begins once the shares ``positives / rows`` rise from block to block."""
    starts, sums, weights = [], [], []
    for start, (total, weight) in enumerate(zip(positives.tolist(), rows.tolist())):
        while sums and sums[-1] * weight >= total * weights[-1]:
            total += sums.pop()
            weight += weights.pop()
            start = starts.pop()
        starts.append(start)
        sums.append(total)
        weights.append(weight)
    return np.array(starts, dtype=np.int64)


def calibrate_scores(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Add ``calibrated``, the chance that a row of this score is positive.

    ``keys`` name the forest that gave the score and are never null; ``label`` is 0 or 1.
    Rows without a score are left out.
    """
    keys = list(keys)
    rows = scored_rows(df, score)
    points = rows.groupBy(*keys, F.col(score).alias("_score")).agg(
        F.sum(F.col(label).cast("long")).alias("_pos"), F.count(F.lit(1)).alias("_n")
    )
    ordered = points.repartitionByRange(*keys, "_score").sortWithinPartitions(*keys, "_score")

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            block = np.empty(len(pdf))
            for own in pdf.groupby(keys, sort=False).indices.values():
                starts = pool_violators(pdf["_pos"].to_numpy()[own], pdf["_n"].to_numpy()[own])
                block[own] = np.repeat(pdf["_score"].to_numpy()[own][starts], np.diff([*starts, len(own)]))
            yield pdf.assign(_block=block)

    # Stored, because the blocks depend on how the scores were dealt to tasks.
    pooled = cut_lineage(ordered.mapInPandas(pool, T.StructType([*points.schema, T.StructField("_block", T.DoubleType())])))
    blocks = pooled.groupBy(*keys, "_block").agg(F.sum("_pos").alias("_pos"), F.sum("_n").alias("_n"))

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block")
        starts = pool_violators(pdf["_pos"].to_numpy(), pdf["_n"].to_numpy())
        shares = np.add.reduceat(pdf["_pos"].to_numpy(), starts) / np.add.reduceat(pdf["_n"].to_numpy(), starts)
        return pdf[[*keys, "_block"]].assign(calibrated=np.repeat(shares, np.diff([*starts, len(pdf)])))

    merged = T.StructType([*[points.schema[k] for k in keys], *T.StructType.fromDDL("_block double, calibrated double")])
    levels = pooled.join(blocks.groupBy(*keys).applyInPandas(merge, merged), [*keys, "_block"]).select(*keys, "_score", "calibrated")
    return rows.withColumn("_score", F.col(score)).join(levels, [*keys, "_score"]).select(*df.columns, "calibrated")
