"""Anomaly scores of single rows by random half-spaces, from a sample of fixed size.

A chain is a list of random cuts, each on one sensor. A row's depth in a chain is the
number of cuts after which some earlier row still lies on the same side of all of them.
Cuts fall inside the range of the earlier rows or beyond it by up to its width, so a row
far outside is soon alone, while usual rows keep company to the end.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Larger values would overflow when ranges are taken.
LARGEST = 1e150


@lru_cache(maxsize=8)
def chains(n_sensors: int, n_chains: int, n_cuts: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sensor and place of each cut; places 0 and 1 are the ends of the earlier rows' range."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, n_sensors, (n_chains, n_cuts)), rng.uniform(-1, 2, (n_chains, n_cuts))


def score_row(row: np.ndarray, earlier: np.ndarray, sensor: np.ndarray, place: np.ndarray) -> float:
    """1 for a row that the first cut of every chain parts from all earlier rows, 0 for one that none does."""
    low, high = earlier.min(axis=0), earlier.max(axis=0)
    # A sensor that never changed has no range: a hundredth of its value takes that role.
    width = np.where(high > low, high - low, np.where(low == 0, 1.0, np.abs(low) / 100))
    cut = low[sensor] + place * width[sensor]
    parted = (earlier[:, sensor] > cut) != (row[sensor] > cut)
    together = np.where(parted.any(axis=2), parted.argmax(axis=2), sensor.shape[1])
    return 1.0 - float(together.max(axis=0).mean()) / sensor.shape[1]


class UnitSample:
    """A random sample of the rows that a unit has shown; every row is as likely to be in it."""

    def __init__(self, size: int, seed: int, seen: int = 0, rows: np.ndarray | None = None, n_sensors: int = 0):
        self.size, self.seed, self.seen = size, seed, seen
        self.rows = np.empty((0, n_sensors)) if rows is None else rows

    def add(self, row: np.ndarray) -> None:
        """The choice depends on the row's number alone, so a restart changes nothing."""
        if self.seen < self.size:
            self.rows = np.vstack([self.rows, row])
        else:
            place = int(np.random.default_rng((self.seed, self.seen)).integers(0, self.seen + 1))
            if place < self.size:
                self.rows[place] = row
        self.seen += 1


def score_arrivals(rows: np.ndarray, sample: UnitSample, n_chains: int, n_cuts: int) -> np.ndarray:
    """Score rows one after the other against those before them; a unit's first row gets 0.5."""
    sensor, place = chains(rows.shape[1], n_chains, n_cuts, sample.seed)
    scores = np.full(len(rows), 0.5)
    for i, row in enumerate(np.clip(rows, -LARGEST, LARGEST)):
        if sample.seen:
            scores[i] = score_row(row, sample.rows, sensor, place)
        sample.add(row)
    return scores
