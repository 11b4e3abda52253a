"""Corrected deliveries, merged readings, and the way from text files to metrics."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cyclesight.jobs import ingest, models

LINES = "source_file string, line_no long, value string, received_at timestamp"


def _line(unit, cycle, value=1.0) -> str:
    return " ".join(map(str, [unit, cycle, 0.0, 0.0, 100.0, *[value + i for i in range(21)]])) + "  "


def _file(fleet, batch=1) -> str:
    return f"incoming/{fleet}/batch-{batch}/train_{fleet}.txt"


def _lines(spark, rows):
    return spark.createDataFrame([(f, n, v, datetime.fromisoformat(t)) for f, n, v, t in rows], LINES)


def test_corrected_delivery_clears_the_quarantine(spark, tmp_path):
    store, quarantine = f"{tmp_path}/typed", f"{tmp_path}/quarantine"
    day = "2026-01-01"
    first = [(_file("007"), 1, _line(1, 1), day), (_file("007"), 2, "broken", day), (_file("B"), 1, "broken", day)]
    typed = ingest.ingest_lines(spark, _lines(spark, first), store, quarantine).collect()
    assert [(r.fleet_code, r.unit_nr) for r in typed] == [("007", 1)]

    def bad():
        rows = spark.read.schema("value string, fleet_code string").parquet(quarantine).where("value is not null")
        return sorted(r.fleet_code for r in rows.collect())

    assert bad() == ["007", "B"]
    corrected = [(_file("007"), 1, _line(1, 1), day), (_file("007"), 2, _line(1, 2), day)]
    typed = ingest.ingest_lines(spark, _lines(spark, corrected), store, quarantine).collect()
    assert sorted(r.time_cycles for r in typed) == [1, 2] and bad() == ["B"]
    typed = ingest.ingest_lines(spark, _lines(spark, first[1:2]), store, quarantine)
    assert typed.count() == 0 and bad() == ["007", "B"]


def test_latest_delivered_line_replaces_stored_copies(spark):
    def stored(fleet, unit, cycle, value):
        return (fleet, unit, cycle, 0.0, 0.0, 100.0, *[value + i for i in range(21)])

    readings = spark.createDataFrame(
        [stored("A", 1, 1, 5.0), stored("A", 1, 1, 6.0), stored("A", 1, 2, 7.0), stored("A", 1, 2, 7.0)],
        ", ".join(f"{c} {'string' if c == 'fleet_code' else 'long' if c in ingest.KEY else 'double'}" for c in ingest.TYPED),
    )
    raw = _lines(
        spark,
        [
            (_file("A", 2), 1, _line(1, 1, 20.0), "2026-02-01"),
            (_file("A", 1), 1, _line(1, 1, 10.0), "2026-03-01"),
            (_file("A", 1), 2, _line(1, 1, 11.0), "2026-03-01"),
            (_file("A", 1), 3, _line(1, 3, 12.0), "2026-03-01"),
            (_file("A", 1), 4, "broken", "2026-03-01"),
        ],
    )
    merged = ingest.merged_readings(readings, raw)
    assert sorted((r.time_cycles, r.s_1) for r in merged.collect()) == [(1, 11.0), (2, 7.0), (2, 7.0), (3, 12.0)]
    again = ingest.merged_readings(merged, raw)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_text_folder_to_metrics(spark, tmp_path):
    """Two fleets in text files; the third has no valid line and so no entry."""
    for fleet, units in (("A", 3), ("B", 2), ("C", 0)):
        folder = tmp_path / "in" / fleet
        folder.mkdir(parents=True)
        rows = [_line(u, c, (u * 37 + c * c) % 11 / 3) for u in range(units) for c in range(1, 61)]
        (folder / f"train_{fleet}.txt").write_bytes("\r\n".join([*rows, "", "broken"]).encode())
    fleets = spark.createDataFrame([("A", 1)], "fleet_code string, regime_count int")
    found = models.detect_text_folder(spark, str(tmp_path / "in"), fleets, str(tmp_path / "out")).collect()
    assert {(r.fleet_code, r.config) for r in found} == {
        (f, c) for f in "AB" for c in ("C1_ref", "C2_naive", "C3_win_unaware", "C4_proposed")
    }
    for r in found:
        assert r.n == (180 if r.fleet_code == "A" else 120)
        assert r.anomaly_rate == pytest.approx(31 / 60)
        assert r.keep_sensors == [f"s_{i}" for i in range(1, 22)] and r.n_win_feats == 84
        assert 0 <= r.auc <= 1 and 0 <= r.f1 <= 1
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert bad.where(F.col("value").isNotNull()).count() == 3
