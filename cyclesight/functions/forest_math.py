"""NumPy kernel of the isolation forest (Liu, Ting and Zhou, ICDM 2008).

Runs inside Spark tasks on one group's rows at a time.  Trees are grown
level by level for all trees at once, and rows are routed through all trees
at once, so the Python interpreter does a handful of array operations per
level instead of one call per node.

Trees are stored as heap-ordered arrays (node ``i`` has children ``2i+1`` and
``2i+2``): ``feature`` (-1 at leaves), ``threshold`` and ``leaf_value``, the
path length credited to a row that ends in that node (its depth plus the
expected depth of the training rows left in it).
"""

from __future__ import annotations

import numpy as np

EULER_GAMMA = 0.5772156649015329


def average_path_length(n) -> np.ndarray:
    """c(n): expected path length of an unsuccessful search in a BST of n keys."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def depth_limit(psi: int) -> int:
    return int(np.ceil(np.log2(max(psi, 2))))


def canonical_order(X: np.ndarray, tiebreak: np.ndarray | None = None) -> np.ndarray:
    """Row order that depends only on row content, never on input order."""
    keys = [X[:, j] for j in range(X.shape[1] - 1, -1, -1)]
    if tiebreak is not None:
        keys.append(tiebreak)
    if not keys:
        return np.arange(X.shape[0])
    return np.lexsort(keys)


def _choose_splits(X, flat, rows, gid, counts, may_split: bool, rng, tries: int = 4):
    """Per node of one level, a feature drawn uniformly among those not
    constant in the node, with its min and max there; -1 where no feature
    varies (or the node may not split).

    Candidates are drawn uniformly and rejected while constant (rejection
    sampling keeps the draw uniform over the varying features), which needs
    one column per try instead of every column (``flat`` holds the values of ``X`` in one row); nodes still undecided after
    a few tries get the full per-feature check.  Group minima and maxima are
    unbuffered ``ufunc.at`` reductions, so rows are never sorted.
    """
    n_groups = len(counts)
    n_feat = X.shape[1]
    chosen = np.full(n_groups, -1, dtype=np.int64)
    lo_f = np.zeros(n_groups)
    hi_f = np.zeros(n_groups)
    open_ = (counts > 1) if (may_split and n_feat) else np.zeros(n_groups, dtype=bool)
    for _ in range(tries):
        if not open_.any():
            break
        # Only rows of undecided nodes are looked at; every try draws for all nodes, so the draws don't depend on that.
        f_try = rng.integers(0, n_feat, size=n_groups)
        undecided = open_[gid]
        rows, gid = rows[undecided], gid[undecided]
        x = flat.take(rows * n_feat + f_try.take(gid))
        lo = np.full(n_groups, np.inf)
        hi = np.full(n_groups, -np.inf)
        np.minimum.at(lo, gid, x)
        np.maximum.at(hi, gid, x)
        ok = open_ & (hi > lo)
        chosen[ok], lo_f[ok], hi_f[ok] = f_try[ok], lo[ok], hi[ok]
        open_ &= ~ok
    if open_.any():
        # Rows of nodes that the last try decided are still listed.
        sel = open_[gid]
        compact = np.cumsum(open_) - 1
        groups = np.flatnonzero(open_)
        cg = compact[gid[sel]]
        vals = X[rows[sel]]
        lo = np.full((len(groups), n_feat), np.inf)
        hi = np.full((len(groups), n_feat), -np.inf)
        np.minimum.at(lo, cg, vals)
        np.maximum.at(hi, cg, vals)
        varying = hi > lo
        f = np.argmax(np.where(varying, rng.random(varying.shape), -1.0), axis=1)
        has = varying.any(axis=1)
        at = np.arange(len(groups))
        g = groups[has]
        chosen[g] = f[has]
        lo_f[g] = lo[at, f][has]
        hi_f[g] = hi[at, f][has]
    return chosen, lo_f, hi_f


def grow_forest(
    X: np.ndarray, n_trees: int, max_samples: int, seed: int, group_size: int | None = None, paths: np.ndarray | None = None
):
    """Grow ``n_trees`` isolation trees on the rows of ``X`` (finite doubles,
    already in canonical order).  ``group_size`` is the size of the group the
    rows were drawn from (defaults to ``len(X)``); the subsample size is
    ``min(max_samples, group_size)``, capped by the rows at hand.

    Returns ``(feature, threshold, leaf_value, psi)``.  When every tree is
    grown on all rows (``psi == len(X)``) and ``paths`` is given, each
    training row's path length minus ``c(psi)`` is also summed into ``paths``
    as its leaf is reached, which is exactly what scoring those rows would
    compute (kept relative to ``c(psi)`` so a row isolated alike in every tree
    gets exactly that path length).
    """
    m, n_feat = X.shape
    group_size = m if group_size is None else group_size
    psi = int(min(max_samples, group_size, m))
    limit = depth_limit(psi)
    n_nodes = 2 ** (limit + 1) - 1
    feature = np.full((n_trees, n_nodes), -1, dtype=np.int32)
    threshold = np.zeros((n_trees, n_nodes), dtype=np.float64)
    leaf_value = np.zeros((n_trees, n_nodes), dtype=np.float64)
    if psi == 0:
        return feature, threshold, leaf_value, psi
    rng = np.random.default_rng(seed)

    if psi == m:
        sample = np.broadcast_to(np.arange(m), (n_trees, m))
    else:
        sample = np.argpartition(rng.random((n_trees, m)), psi - 1, axis=1)[:, :psi]
    rows, flat = sample.reshape(-1), np.ascontiguousarray(X).reshape(-1)
    gid = np.repeat(np.arange(n_trees), psi)  # a row's node: the nodes of a level are numbered tree by tree

    for depth in range(limit + 1):
        if rows.size == 0:
            break
        width = 2**depth
        base = width - 1  # heap index of the level's first node
        counts = np.bincount(gid, minlength=n_trees * width)
        f, f_lo, f_hi = _choose_splits(X, flat, rows, gid, counts, depth < limit, rng)
        splittable = f >= 0

        leaves = np.flatnonzero((counts > 0) & ~splittable)
        values = depth + average_path_length(counts[leaves])
        leaf_value[leaves // width, base + leaves % width] = values
        if paths is not None and psi == m:
            ended = ~splittable[gid]
            level_value = np.zeros(len(counts))
            level_value[leaves] = values - average_path_length(np.array([psi]))[0]
            np.add.at(paths, rows[ended], level_value[gid[ended]])

        # Weighted ends instead of their difference, which can exceed the largest double.
        at = rng.random(len(counts))
        thr = np.maximum(f_lo * (1 - at) + f_hi * at, f_lo)
        thr = np.where(thr >= f_hi, f_lo, thr)
        split = np.flatnonzero(splittable)
        feature[split // width, base + split % width] = f[split]
        threshold[split // width, base + split % width] = thr[split]

        # Route the rows of split nodes to their children; drop rows at leaves.
        keep = splittable[gid]
        rows, gid = rows[keep], gid[keep]
        gid = 2 * gid + (flat.take(rows * n_feat + f.take(gid)) > thr.take(gid))

    return feature, threshold, leaf_value, psi


def fit_score(
    X: np.ndarray, n_trees: int, max_samples: int, seed: int, tiebreak: np.ndarray | None = None, owners: np.ndarray | None = None
):
    """Fit a forest on the rows of X and score those same rows (with ``owners``, also explain them).

    Rows are put in content order first, so the result does not depend on
    input order.  Groups of at most ``max_samples`` rows (every tree sees
    every row) take their scores from the growth itself; larger groups are
    scored by walking the trees.
    """
    order = canonical_order(X, tiebreak)
    Xs = X[order]
    m = len(X)
    paths = np.zeros(m) if m <= max_samples and owners is None else None
    feat, thr, leaf, psi = grow_forest(Xs, n_trees, max_samples, seed, paths=paths)
    if owners is not None:
        return explain_rows(X, feat, thr, leaf, psi, owners)
    if paths is None:
        return score_rows(X, feat, thr, leaf, psi)
    denom = float(average_path_length(np.array([psi]))[0])
    out = np.empty(m)
    if denom == 0.0:
        out.fill(0.5)
        return out
    out[order] = np.exp2(-(denom + paths / n_trees) / denom)
    return out


def _end_nodes(xs: np.ndarray, feature: np.ndarray, threshold: np.ndarray, limit: int) -> np.ndarray:
    """The node in which each row of ``xs`` ends, per tree."""
    t_idx, r_idx = np.arange(feature.shape[0])[:, None], np.arange(xs.shape[0])[None, :]
    node = np.zeros((feature.shape[0], xs.shape[0]), dtype=np.int64)
    for _ in range(limit):
        f = feature[t_idx, node]
        internal = f >= 0
        if not internal.any():
            break
        right = xs[r_idx, np.maximum(f, 0)] > threshold[t_idx, node]
        node = np.where(internal, 2 * node + 1 + right, node)
    return node


def _full_trees(feature: np.ndarray, threshold: np.ndarray, leaf_value: np.ndarray, limit: int):
    """The same trees with every leaf on level ``limit``: what ends higher up passes its value
    down to the left, so that all rows take the same number of steps."""
    feature, threshold, value = feature.copy(), threshold.copy(), leaf_value.copy()
    for level in range(limit):
        at = np.arange(2**level - 1, 2 ** (level + 1) - 1)
        ended = feature[:, at] < 0
        value[:, 2 * at + 1] = np.where(ended, value[:, at], value[:, 2 * at + 1])
        feature[:, 2 * at + 1] = np.where(ended, -1, feature[:, 2 * at + 1])
        threshold[:, at] = np.where(ended, np.inf, threshold[:, at])
    return np.maximum(feature, 0), threshold, value


def score_rows(X: np.ndarray, feature, threshold, leaf_value, psi: int, chunk: int = 1000, together: int = 5) -> np.ndarray:
    """Anomaly score ``2 ** (-mean path length / c(psi))`` of each row of X;
    0.5 when ``c(psi)`` is 0 (a forest fitted on one row).  Rows go in chunks and trees a few
    ``together``, so that what a step reads and writes fits a core's cache."""
    n = X.shape[0]
    out = np.empty(n, dtype=np.float64)
    n_trees = feature.shape[0]
    denom = float(average_path_length(np.array([psi]))[0])
    if n == 0 or n_trees == 0 or denom == 0.0:
        out.fill(0.5)
        return out
    if X.shape[1] == 0:
        X = np.zeros((n, 1))
    chunk = min(chunk, n)
    limit = int(np.log2(feature.shape[1] + 1)) - 1
    feature, threshold, value = _full_trees(feature, threshold, leaf_value, limit)
    # Level by level, with the trees side by side: the children of a level's node i are nodes 2i and 2i + 1 of the next.
    levels = [slice(2**level - 1, 2 ** (level + 1) - 1) for level in range(limit + 1)]
    groups = []
    for first in range(0, n_trees, together):
        trees = slice(first, first + together)
        splits = [(feature[trees, at].astype(np.int64).ravel() * chunk, threshold[trees, at].ravel()) for at in levels[:-1]]
        groups.append((trees, splits, value[trees, levels[-1]].ravel()))
    row, paths = np.arange(chunk), np.empty((n_trees, chunk))
    for start in range(0, n, chunk):
        # The last chunk begins earlier, to be as long as the others.
        own = slice(min(start, n - chunk), min(start, n - chunk) + chunk)
        xs = np.ascontiguousarray(X[own].T)
        for trees, splits, ends in groups:
            node = np.repeat(np.arange(len(paths[trees]))[:, None], chunk, axis=1)
            at, x, limits = np.empty_like(node), np.empty(node.shape), np.empty(node.shape)
            for features, thresholds in splits:
                # All positions are valid; "clip" only spares a copy of the output.
                features.take(node, out=at, mode="clip")
                at += row
                xs.take(at, out=x, mode="clip")
                thresholds.take(node, out=limits, mode="clip")
                node += node
                node += x > limits
            ends.take(node, out=paths[trees], mode="clip")
        # Mean path length, taken relative to the first tree so that rows
        # isolated alike in every tree get exactly that path length.
        depth = paths[0] + (paths - paths[0]).mean(axis=0)
        out[own] = np.exp2(-depth / denom)
    return out


def _expected_paths(feature: np.ndarray, leaf_value: np.ndarray, psi: int) -> np.ndarray:
    """Mean path length of the training rows that pass through each node.

    A leaf's value tells how many rows it holds: it is its depth plus ``c(rows)``.
    """
    sizes = average_path_length(np.arange(1, psi + 1))
    depth = np.floor(np.log2(np.arange(1, feature.shape[1] + 1)))
    rows = 1.0 + np.searchsorted((sizes[1:] + sizes[:-1]) / 2, leaf_value - depth)
    expected = leaf_value.copy()
    for level in range(int(depth[-1]) - 1, -1, -1):
        at = np.arange(2**level - 1, 2 ** (level + 1) - 1)
        left, right = 2 * at + 1, 2 * at + 2
        split = feature[:, at] >= 0
        both = rows[:, left] + rows[:, right]
        mean = (rows[:, left] * expected[:, left] + rows[:, right] * expected[:, right]) / both
        rows[:, at] = np.where(split, both, rows[:, at])
        expected[:, at] = np.where(split, mean, expected[:, at])
    return expected


def explain_rows(X: np.ndarray, feature, threshold, leaf_value, psi: int, owners: np.ndarray, chunk: int = 5000) -> np.ndarray:
    """Per row: its score, the score of a row to which nothing contributes, and what each owner contributes.

    ``owners`` gives the number of the owner of each feature. On its way down a tree
    a row's expected path length changes with every split; the change counts for the
    owner of the split's feature. The contributions of a row add up to the logarithm
    (base 2) of its score over the common one.
    """
    n_trees, n_nodes = feature.shape
    out = np.zeros((len(X), 2 + int(owners.max(initial=-1)) + 1))
    out[:, 0] = score_rows(X, feature, threshold, leaf_value, psi)
    denom = float(average_path_length(np.array([psi]))[0])
    if n_trees == 0 or denom == 0.0:
        out[:, 1] = 0.5
        return out
    expected = _expected_paths(feature, leaf_value, psi) / (denom * n_trees)
    out[:, 1] = np.exp2(-expected[:, 0].sum())
    # Contributions up to each node: those up to its parent, and the change by the parent's split.
    upto = np.zeros((n_trees, n_nodes, out.shape[1] - 2))
    trees = np.arange(n_trees)[:, None]
    for level in range(1, depth_limit(psi) + 1):
        at = np.arange(2**level - 1, min(2 ** (level + 1) - 1, n_nodes))
        parent = (at - 1) // 2
        split = feature[:, parent]
        upto[:, at] = upto[:, parent]
        change = np.where(split >= 0, expected[:, parent] - expected[:, at], 0.0)
        upto[trees, at[None, :], owners[np.maximum(split, 0)]] += change
    for start in range(0, len(X), chunk):
        node = _end_nodes(X[start : start + chunk], feature, threshold, depth_limit(psi))
        for tree, ends in zip(upto, node):
            out[start : start + chunk, 2:] += tree[ends]
    return out
