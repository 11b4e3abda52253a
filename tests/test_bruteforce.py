"""Jobs without reference SQL, checked against brute force on the tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cyclesight.jobs import models

SENSORS = [f"s_{i}" for i in range(1, 22)]


@pytest.fixture(scope="module")
def readings_pdf(data_root):
    return pd.read_parquet(data_root / "sf0.01" / "cycle_readings.parquet")


def test_approx_quantiles_rank_error(spark, data_root, readings_pdf):
    got = models.approx_sensor_quantiles(spark, str(data_root / "sf0.01")).toPandas()
    for row in got.itertuples():
        v = readings_pdf.loc[readings_pdf.fleet_code == row.fleet_code, row.sensor].to_numpy(dtype=float)
        v = np.sort(v[np.isfinite(v)])
        assert row.n == len(v)
        if len(v) == 0:
            assert row.p05 is None or math.isnan(row.p05)
            continue
        for q, val in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * len(v))
            lo = np.searchsorted(v, val, side="left") + 1
            hi = np.searchsorted(v, val, side="right")
            assert val in v
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
        assert row.p05 <= row.p50 <= row.p95


def test_approx_unit_counts(spark, data_root, readings_pdf):
    got = models.approx_fleet_summary(spark, str(data_root / "sf0.01")).toPandas().set_index("fleet_code")
    exact = readings_pdf.groupby("fleet_code").agg(units=("unit_nr", "nunique"), rows=("unit_nr", "size"))
    for fleet, row in exact.iterrows():
        assert got.loc[fleet, "rows"] == row.rows
        assert abs(got.loc[fleet, "units_approx"] - row.units) <= 0.05 * row.units


def _inertia(P, w, C):
    return float((((P[:, None, :] - C[None]) ** 2).sum(-1).min(axis=1) * w).sum())


def test_regimes_reach_the_best_objective_found_by_restarts(spark, data_root, readings_pdf):
    tables = str(data_root / "sf0.01")
    centres = models.regime_centroids(spark, tables).toPandas()
    ks = pd.read_parquet(data_root / "sf0.01" / "fleets.parquet").set_index("fleet_code").regime_count
    settings = ["setting_1", "setting_2", "setting_3"]
    rng = np.random.default_rng(7)
    for fleet, group in centres.groupby("fleet_code"):
        k = int(ks.get(fleet, 1))
        pts = readings_pdf.loc[readings_pdf.fleet_code == fleet, settings].dropna()
        agg = pts.value_counts().reset_index()
        P = agg[settings].to_numpy(float)
        w = agg["count"].to_numpy(float)
        C = group.sort_values("cond")[settings].to_numpy(float)
        assert len(C) == min(k, len(P))
        assert (np.diff(C[:, 0]) >= 0).all()
        best = np.inf
        for _ in range(20):
            D = P[rng.choice(len(P), size=len(C), replace=False)]
            for _ in range(100):
                a = ((P[:, None, :] - D[None]) ** 2).sum(-1).argmin(axis=1)
                D = np.array([np.average(P[a == j], axis=0, weights=w[a == j]) if (a == j).any() else D[j] for j in range(len(D))])
            best = min(best, _inertia(P, w, D))
        assert _inertia(P, w, C) <= best * (1 + 1e-9) + 1e-9


def test_regime_statistics_match_pandas(spark, data_root, readings_pdf):
    tables = str(data_root / "sf0.01")
    centres = models.regime_centroids(spark, tables).toPandas()
    stats = models.regime_statistics(spark, tables).toPandas().set_index(["fleet_code", "cond", "sensor"])
    settings = ["setting_1", "setting_2", "setting_3"]
    rows = readings_pdf.dropna(subset=settings)
    for fleet, group in rows.groupby("fleet_code"):
        C = centres[centres.fleet_code == fleet].sort_values("cond")
        P = group[settings].to_numpy(float)
        cond = ((P[:, None, :] - C[settings].to_numpy(float)[None]) ** 2).sum(-1).argmin(axis=1)
        for c in np.unique(cond):
            part = group[cond == c]
            for s in ("s_2", "s_9", "s_11"):
                got = stats.loc[(fleet, int(c), s)]
                v = part[s]
                assert got.null_count == v.isna().sum()
                finite = v.dropna().to_numpy(float)
                if len(finite) >= 2 and np.isfinite(finite).all():
                    assert got["mean"] == pytest.approx(finite.mean(), rel=1e-9, abs=1e-9)
                    assert got["stddev"] == pytest.approx(finite.std(ddof=1), rel=1e-6, abs=1e-9)
                if len(finite):
                    assert bool(got.constant) == (finite.min() == finite.max())
