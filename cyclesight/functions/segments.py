"""Best cuts of courses into level runs, by optimal partitioning with pruning (Killick et al., 2012)."""

from __future__ import annotations

import numpy as np


def level_runs(courses: np.ndarray, min_length: int, penalty: float) -> list[list[int]]:
    """Where the runs of each course begin, for courses of equal length (one per row).

    The runs have at least ``min_length`` entries and make the squared deviations from
    their means plus ``penalty`` per cut as small as possible.  Starts that can't be part
    of a best partition any more are dropped on the way, for all courses together.
    """
    count, n = courses.shape
    centred = courses - courses.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (centred, centred**2))
    best = np.full((count, n + 1), np.inf)
    best[:, 0] = -penalty
    origin = np.zeros((count, n + 1), dtype=np.int64)
    starts, until = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    for end in range(min_length, n + 1):
        start = end - min_length
        if start == 0 or start >= min_length:
            starts, until = np.append(starts, start), np.append(until, n + 1)
        inside = squares[:, end, None] - squares[:, starts] - (sums[:, end, None] - sums[:, starts]) ** 2 / (end - starts)
        cost = best[:, starts] + inside
        chosen = cost.argmin(axis=1)
        origin[:, end] = starts[chosen]
        best[:, end] = cost[np.arange(count), chosen] + penalty
        # A cut at ``end`` beats such a start as soon as the run after it is long enough.
        beaten = (cost >= best[:, end, None]).all(axis=0)
        until[beaten] = np.minimum(until[beaten], end + min_length)
        left = until > end + 1
        starts, until = starts[left], until[left]
    runs = []
    for own in origin:
        begins, at = [], n
        while at > 0:
            at = int(own[at])
            begins.append(at)
        runs.append(begins[::-1])
    return runs
