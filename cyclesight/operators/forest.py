"""Isolation forests fitted and applied per group, as Spark jobs.

MLlib has no isolation forest, so the tree arithmetic is NumPy inside Spark
tasks (``functions.forest_math``); Spark does the partitioning:

1. *Small groups* (at most ``group_rows`` rows, e.g. one unit's history): rows
   are hash-partitioned by group and sorted, and one ``mapInPandas`` pass fits
   and scores each group from large Arrow batches.  One shuffle of the feature
   rows, nothing on the driver.
2. *Large groups* (a fleet, a bucket of a fleet): no task holds a whole group.
   Every tree draws its own rows from the whole group by content hashes, in one
   pass and without replacement; frequent copies are drawn by their number.  Trees
   are grown a few at a time, each from a few hundred rows.  Rows are then
   scored where they are:

   * if the fitted forests are small enough (checked), they are broadcast
     and rows are scored in ``mapInPandas`` with no shuffle at all;
   * otherwise rows are salted into sub-groups sized from the group counts,
     the trees are replicated per salt, and a cogrouped ``applyInPandas``
     scores each (group, salt) pair in a bounded task.

Inside a job a row's features are one array. Those of large groups can be computed anew for
scoring (``prepare``); only drawn rows are then stored with them.

A group's path depends on its own size only.  Randomness comes from the seed and
the content of the rows, so scores do not depend on input order or partitioning.
Features must already be finite (see ``functions.columns.sanitize``).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import uniform_hash
from ..functions.forest_math import explain_rows, fit_score, grow_forest, score_rows
from ..session import cut_lineage, shuffle_partitions
from ..spec import MAX_SAMPLES, SEED, TREES

# Rows drawn per tree beyond its sample, so that chance rarely leaves it short.
DRAW_SLACK = 1.5
# Copies that make up this part of a group or more are drawn by their number.
FREQUENT = 1000
GROUP_ROWS = 28_000
TREES_PER_TASK = 10
ROWS_PER_SCORE_TASK = 200_000
# About 20 bytes per node (feature, threshold, leaf value): 10M nodes is ~200 MB.
MAX_BROADCAST_NODES = 10_000_000


def _score_schema(df: DataFrame, carry, owners=None) -> T.StructType:
    fields = [df.schema[c] for c in carry]
    explained = [] if owners is None else T.StructType.fromDDL("base_score double, contributions array<double>").fields
    return T.StructType([*fields, T.StructField("score", T.DoubleType(), False), *explained])


def _with_scores(rows: pd.DataFrame, scores: np.ndarray, owners) -> pd.DataFrame:
    if owners is None:
        return rows.assign(score=scores)
    return rows.assign(score=scores[:, 0], base_score=scores[:, 1], contributions=list(scores[:, 2:]))


def _scores_of(X: np.ndarray, forest: tuple, owners) -> np.ndarray:
    return score_rows(X, *forest) if owners is None else explain_rows(X, *forest, owners)


def _room(rows: int, owners) -> np.ndarray:
    return np.empty(rows if owners is None else (rows, 3 + int(owners.max(initial=-1))))


def _matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["_x"].to_numpy()).astype(np.float64, copy=False)


def _packed(features: list[str] | str) -> Column:
    """All features of a row in one array: dozens of columns make row code too long to be compiled."""
    return (F.col(features) if isinstance(features, str) else F.array(*features)).cast("array<double>").alias("_x")


def isolation_forest(
    df: DataFrame,
    group: list[str],
    features: list[str] | str,
    carry: list[str],
    n_trees: int = TREES,
    max_samples: int = MAX_SAMPLES,
    seed: int = SEED,
    group_rows: int = GROUP_ROWS,
    materialise: bool = True,
    clustered: bool = False,
    owners: list[int] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    gather: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fit one forest per value of ``group`` and score that group's rows.

    ``features`` must hold finite doubles: a list of columns, or the name of one
    array column.  Returns ``carry`` columns plus
    ``score`` in (0, 1], higher meaning more anomalous; one row per input row.
    The input is read more than once (group sizes, then fitting and scoring), so
    it is stored once first unless ``materialise`` is false, for inputs that
    are already stored or cheaper to recompute than to write.  With
    ``clustered`` the rows of each group already stand together in one
    partition, as after a window over the group, and groups are small: they are
    fitted right there.

    ``prepare`` adds the features to the rows of whole groups. It runs once for fitting
    and once for scoring, so that features, often many times as large as the rows
    they come from, are never stored.  ``gather`` does the same and leaves the rows of each
    group one after the other in one partition: small groups are fitted right there, and
    their features are not shuffled either.

    ``owners`` asks for reasons. It gives each feature the number of what it belongs
    to (such as its sensor) and adds ``base_score``, one value per forest, and
    ``contributions``: how far each owner moved ``log2(score)`` away from it.
    """
    group, carry = list(group), list(carry)
    owners = None if owners is None else np.array(owners, dtype=np.int64)

    def featured(rows: DataFrame, prepare=prepare) -> DataFrame:
        rows = rows if prepare is None else prepare(rows)
        rows = rows.select(*dict.fromkeys([*group, *carry]), _packed(features))
        return rows.withColumn("_u", uniform_hash(*group, "_x", seed=seed))

    if clustered:
        return _fit_and_score(featured(df), group, carry, n_trees, max_samples, seed, owners)
    if prepare is None:
        df = featured(df)
        df = cut_lineage(df) if materialise else df
        featured = _unchanged
    if not group:
        df, group = df.withColumn("_g", F.lit(0)), ["_g"]

    def arranged(rows: DataFrame) -> DataFrame:
        return _arranged(featured(rows), group) if gather is None else featured(rows, gather)

    sizes = cut_lineage(df.groupBy(*group).agg(F.count(F.lit(1)).alias("_m")))
    is_large = F.col("_m") > group_rows
    groups, large = sizes.agg(F.count("*"), F.count(F.when(is_large, 1))).first()
    if not large:
        return _fit_and_score(arranged(df), group, carry, n_trees, max_samples, seed, owners)
    whole = featured(df if large == groups else df.join(sizes.where(is_large), group, "left_semi"))
    big = whole.join(sizes, group)
    trees = _fit_drawn(big, group, n_trees, max_samples, seed)
    n_nodes = 2 ** (math.ceil(math.log2(max_samples)) + 1) - 1
    if large * n_trees * n_nodes > MAX_BROADCAST_NODES:
        scored = _score_salted(big, trees, group, carry, owners)
    else:
        scored = _score_broadcast(whole, trees, group, carry, owners)
    if large == groups:
        return scored
    small = arranged(df.join(sizes.where(~is_large), group, "left_semi"))
    return scored.unionByName(_fit_and_score(small, group, carry, n_trees, max_samples, seed, owners))


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows


def fit_forests(
    df: DataFrame,
    group: list[str],
    features: list[str] | str,
    n_trees: int = TREES,
    max_samples: int = MAX_SAMPLES,
    seed: int = SEED,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One forest per value of ``group`` as a table with a row per tree, to be
    stored and applied to other rows with ``apply_forests``.

    ``features`` are columns or one array column. ``counted`` has the same groups with as many
    rows, and serves to count them where features are costly to compute."""
    rows = df.select(*group, _packed(features)).withColumn("_u", uniform_hash(*group, "_x", seed=seed))
    sizes = cut_lineage((df if counted is None else counted).groupBy(*group).agg(F.count(F.lit(1)).alias("_m")))
    return _fit_drawn(rows.join(sizes, group), group, n_trees, max_samples, seed)


def apply_forests(df: DataFrame, trees: DataFrame, group: list[str], features: list[str] | str, carry: list[str]) -> DataFrame:
    """``carry`` columns and ``score`` of the rows whose group has a forest in ``trees``."""
    fitted = cut_lineage(trees.groupBy(*group).agg((F.max("_s") * ROWS_PER_SCORE_TASK).alias("_m")))
    rows = df.select(*dict.fromkeys([*group, *carry]), _packed(features)).join(fitted, group)
    # Feature numbers take four bytes a node.
    nodes = trees.agg(F.sum(F.octet_length("_feature")) / 4).first()[0] or 0
    score = _score_salted if nodes > MAX_BROADCAST_NODES else _score_broadcast
    return score(rows, trees, group, carry)


def _arranged(rows: DataFrame, group) -> DataFrame:
    """Rows hash-partitioned by group and sorted, so that a group stands together."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *group).sortWithinPartitions(*group)


def _fit_and_score(rows, group, carry, n_trees, max_samples, seed, owners=None) -> DataFrame:
    """Fit and score every (small) group in one pass.

    A group's rows are contiguous; ``mapInPandas`` receives large Arrow
    batches and cuts them at group boundaries itself, instead of paying one
    JVM-to-Python round trip per group.  A group cut by a batch boundary is
    carried into the next batch.
    """
    schema = _score_schema(rows, carry, owners)

    def score_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        starts = _group_starts(pdf, group)
        X_all = _matrix(pdf)
        u_all = pdf["_u"].to_numpy()
        scores = _room(len(pdf), owners)
        for a, b in zip(starts, [*starts[1:], len(pdf)]):
            scores[a:b] = fit_score(X_all[a:b], n_trees, max_samples, seed, u_all[a:b], owners)
        return _with_scores(pdf[carry].reset_index(drop=True), scores, owners)

    def run(batches):
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = int(_group_starts(pdf, group)[-1])
            pending = pdf.iloc[last:]
            if last:
                yield score_groups(pdf.iloc[:last].reset_index(drop=True))
        if pending is not None and not pending.empty:
            yield score_groups(pending.reset_index(drop=True))

    return rows.mapInPandas(run, schema)


def _group_starts(pdf: pd.DataFrame, group) -> np.ndarray:
    """Row positions where a new group begins (rows sorted by group)."""
    changed = np.zeros(len(pdf), dtype=bool)
    changed[0] = True
    for c in group:
        v = pdf[c].to_numpy()
        changed[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(changed)


def _prime_from(n: int) -> int:
    while any(n % i == 0 for i in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def _many_copies(rows: DataFrame, group) -> DataFrame:
    """Contents that make up ``1 / FREQUENT`` of a group or more, with their number of copies.

    A heavy-hitter sketch per task, merged: rows aren't regrouped. Its counts are off
    by less than a thousandth of the group.
    """
    top = F.expr(f"approx_top_k(_content, {FREQUENT}, {10 * FREQUENT})")
    found = rows.groupBy(*group, "_m").agg(top.alias("_top")).select(*group, "_m", F.inline("_top").alias("_content", "_copies"))
    return cut_lineage(found.where(F.col("_copies") * FREQUENT >= F.col("_m")).drop("_m"))


def _tree_draws(big, group, features, n_trees, max_samples, seed) -> DataFrame:
    """The rows that each tree draws from its group, as ``_tree`` and ``_order``.

    Every row decides by its own hash how many trees it enters, and these are all different: it
    walks round a prime number of places, of which the first ``n_trees`` are trees. Copies of a
    row would make the same choice. That does no harm while they are few; a frequent row
    enters each tree by its number of copies instead.
    """
    per_tree = F.lit(max_samples * DRAW_SLACK) / F.col("_m")
    places = _prime_from(n_trees)
    draws = F.least(F.floor(per_tree * places + F.col("_u")), F.lit(places)).cast("int")
    rows = big.withColumn("_content", F.xxhash64(*group, *features, F.lit(seed))).withColumn("_draws", draws)
    # One pass over the input: only rows that some tree draws keep their features.
    drawn = [F.when(F.col("_draws") > 0, F.col(c)).alias(c) for c in features]
    marked = cut_lineage(rows.select(*group, "_m", "_content", "_draws", *drawn))
    start, step = (F.xxhash64("_content", F.lit(i)) for i in (1, 2))
    place = F.pmod(F.pmod(start, F.lit(places)) + F.col("_draw") * (1 + F.pmod(step, F.lit(places - 1))), F.lit(places))
    size = F.greatest(F.lit(1), F.ceil(F.col("_m") / ROWS_PER_SCORE_TASK)).cast("long")
    kept = [*group, *features, F.col("_tree").cast("int").alias("_tree"), F.xxhash64("_content", "_tree", "_copy").alias("_order"), size.alias("_s")]

    frequent = _many_copies(marked, group)
    some = not frequent.isEmpty()
    single = marked.where(F.col("_draws") > 0).withColumn("_copy", F.lit(0))
    single = single.join(frequent, [*group, "_content"], "left_anti") if some else single
    single = single.withColumn("_draw", F.explode(F.sequence(F.lit(1), F.col("_draws")))).withColumn("_tree", place)
    single = single.where(F.col("_tree") < n_trees).select(*kept)
    if not some:
        return single
    repeated = rows.join(frequent, [*group, "_content"]).dropDuplicates([*group, "_content"])
    repeated = repeated.withColumn("_tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
    copies = F.floor(per_tree * F.col("_copies") + uniform_hash("_content", "_tree")).cast("int")
    repeated = repeated.withColumn("_n", copies).where(F.col("_n") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    return single.unionByName(repeated.select(*kept))


def _fit_drawn(big, group, n_trees, max_samples, seed) -> DataFrame:
    """Grow every tree from its own draws; one row per tree, its arrays as bytes."""
    draws = _tree_draws(big, group, ["_x"], n_trees, max_samples, seed)
    keys = [draws.schema[c] for c in group]
    tree = "_tree int, _psi int, _s long, _feature binary, _threshold binary, _leaf binary"
    schema = T.StructType([*keys, *T.StructType.fromDDL(tree).fields])

    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        grown = []
        for number, own in pdf.sort_values(["_tree", "_order"]).groupby("_tree"):
            feat, thr, leaf, psi = grow_forest(_matrix(own.iloc[:max_samples]), 1, max_samples, seed + int(number))
            grown.append((*key[:-1], number, psi, own["_s"].iloc[0], feat[0].tobytes(), thr[0].tobytes(), leaf[0].tobytes()))
        return pd.DataFrame(grown, columns=schema.names)

    return draws.groupBy(*group, F.floor(F.col("_tree") / TREES_PER_TASK).alias("_part")).applyInPandas(fit, schema)


def _stack_trees(pdf: pd.DataFrame):
    """A group's trees as arrays with a row per tree; shallower trees are filled up with leaves."""
    pdf = pdf.sort_values("_tree")

    def stacked(column: str, dtype, fill) -> np.ndarray:
        trees = [np.frombuffer(x, dtype) for x in pdf[column]]
        out = np.full((len(trees), max(map(len, trees))), fill, dtype)
        for row, tree in zip(out, trees):
            row[: len(tree)] = tree
        return out

    return stacked("_feature", np.int32, -1), stacked("_threshold", np.float64, 0), stacked("_leaf", np.float64, 0), int(pdf["_psi"].max())


def _score_broadcast(rows, trees, group, carry, owners=None) -> DataFrame:
    """Collect the (size-checked) forests, broadcast them, score in place."""
    forests = {}
    for key, pdf in trees.toPandas().groupby(group, sort=False):
        key = key if isinstance(key, tuple) else (key,)
        forests[tuple(key)] = _stack_trees(pdf)
    shared = rows.sparkSession.sparkContext.broadcast(forests)
    schema = _score_schema(rows, carry, owners)

    def score(batches):
        table = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            scores, X = _room(len(pdf), owners), _matrix(pdf)
            for key, idx in pdf.groupby(group, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                scores[idx] = _scores_of(X[idx], table[tuple(key)], owners)
            yield _with_scores(pdf[carry], scores, owners)

    return rows.mapInPandas(score, schema)


def _score_salted(rows, trees, group, carry, owners=None) -> DataFrame:
    """Score without collecting the forests: split each group into salts of
    bounded size, copy its trees to every salt, cogroup (group, salt)."""
    salts = F.greatest(F.lit(1), F.ceil(F.col("_m") / ROWS_PER_SCORE_TASK))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*carry, "_x"), salts).cast("int"))
    tree_copies = trees.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_s") - 1).cast("array<int>")))
    schema = _score_schema(rows, carry, owners)

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty:
            return pd.DataFrame({f.name: [] for f in schema.fields})
        return _with_scores(left[carry], _scores_of(_matrix(left), _stack_trees(right), owners), owners)

    keys = [*group, "_salt"]
    return salted.groupBy(*keys).cogroup(tree_copies.groupBy(*keys)).applyInPandas(score, schema)
