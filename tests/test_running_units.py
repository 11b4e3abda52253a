"""Running units: similar histories, forecast life and scores given on arrival."""

import numpy as np
import pytest

from cyclesight.functions.half_spaces import UnitSample, score_arrivals
from cyclesight.operators.remaining import fit_remaining_life, forecast_remaining_life
from cyclesight.spec import SENSORS

KEYS = "fleet_code string, unit_nr long, time_cycles long"


def slow_alignment(query, course, band):
    """Smallest sum of distances and the position where it ends, from the full table."""
    table = np.full((len(query), len(course)), np.inf)
    for i in range(len(query)):
        for j in range(max(0, i - band), min(len(course), i + band + 1)):
            before = [table[a, b] for a, b in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if a >= 0 and b >= 0]
            table[i, j] = (min(before, default=np.inf) if i or j else 0) + np.sqrt(((query[i] - course[j]) ** 2).sum())
    end = int(table[-1].argmin())
    return table[-1, end], end


def _rows(spark, courses):
    """Readings whose first sensor follows the course of (fleet, unit), the others being 0."""
    rows = [(f, u, c + 1, float(x), *[0.0] * 20) for (f, u), course in courses.items() for c, x in enumerate(course)]
    return spark.createDataFrame(rows, f"{KEYS}, " + ", ".join(f"{s} double" for s in SENSORS))


def test_forecast_follows_wear(spark):
    """Made-up units whose first sensor rises as the logarithm of their remaining life falls."""
    rng = np.random.default_rng(3)
    courses = {("A", u): 3 - np.log1p(np.arange(n)[::-1]) / 2 for u, n in enumerate(rng.integers(60, 200, 30))}
    points = _rows(spark, courses)
    latest = _rows(spark, {k: c[: len(c) - 10 * (k[1] % 5)] for k, c in courses.items()} | {("B", 1): [0.0]})
    found = forecast_remaining_life(latest, fit_remaining_life(points)).collect()
    assert sorted(r.unit_nr for r in found) == list(range(30))
    for r in found:
        assert r.last_cycle == len(courses["A", r.unit_nr]) - 10 * (r.unit_nr % 5)
        assert r.forecast == pytest.approx(10 * (r.unit_nr % 5), abs=1)


def test_outliers_score_above_usual_rows():
    rng = np.random.default_rng(4)
    for drift in (0, 0.02):
        rows = rng.normal(size=(400, 21)) + drift * np.arange(400)[:, None]
        rows[:, 5:9] = 100.0
        sample = UnitSample(64, 42, n_sensors=21)
        scores = score_arrivals(rows, sample, 25, 16)
        assert scores[0] == 0.5 and scores.min() >= 0 and scores.max() <= 1 and len(sample.rows) == 64
        for far in (rows.max(axis=0) * 5 + 50, rows.min(axis=0) * 5 - 600, np.full(21, 1e308)):
            assert score_arrivals(far[None], UnitSample(64, 42, 400, sample.rows.copy()), 25, 16)[0] > max(np.median(scores), 0.5)
