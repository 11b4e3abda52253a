"""Laws of the detector jobs, on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cyclesight.jobs import models
from cyclesight.operators.labels import horizon_label
from cyclesight.session import readings


def test_tagged_scores_laws(spark, data_root):
    tables = str(data_root / "sf0.001")
    scores = models.tagged_config_scores(spark, tables).cache()
    rows = readings(spark, tables)
    assert scores.count() == 4 * rows.count()
    assert scores.where((F.col("score") <= 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    labels = horizon_label(rows).select("fleet_code", "unit_nr", "time_cycles", F.col("label").alias("want"))
    mismatched = scores.join(labels, ["fleet_code", "unit_nr", "time_cycles"]).where(F.col("label") != F.col("want"))
    assert mismatched.count() == 0
    per_config = {r.config: r["count"] for r in scores.groupBy("config").count().collect()}
    assert set(per_config) == {"C1_ref", "C2_naive", "C3_win_unaware", "C4_proposed"}


def test_compare_reports_fixed_fields(spark, data_root):
    tables = str(data_root / "sf0.001")
    report = models.compare_detectors(spark, tables).collect()
    assert sorted(r.config for r in report) == ["C1_ref", "C2_naive", "C3_win_unaware", "C4_proposed"]
    n = readings(spark, tables).where("fleet_code = 'FLT149'").count()
    for r in report:
        assert r.n == n and r.n_win_feats == 4 * len(r.keep_sensors)
        assert all(0.0 <= getattr(r, m) <= 1.0 for m in ("ap", "precision", "recall", "f1"))


def test_lead_time_laws(spark, data_root):
    lead = models.detection_lead_time(spark, str(data_root / "sf0.001")).collect()
    assert lead
    for r in lead:
        if r.first_flagged_cycle is not None:
            assert r.lead_cycles == r.last_cycle - r.first_flagged_cycle >= 0
            assert 1 <= r.flagged_rows <= r.rows
        else:
            assert r.flagged_rows == 0 and r.lead_cycles is None
