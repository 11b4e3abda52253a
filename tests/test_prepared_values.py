"""Values of preparation, fleet scoring, alarms, trends and result merges against pandas."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclesight.jobs import models, reports
from cyclesight.operators.curve import alarm_episodes
from cyclesight.operators.regimes import regime_counts
from cyclesight.session import kept_dir
from cyclesight.spec import SENSORS

KEY = ["fleet_code", "unit_nr", "time_cycles"]
CONFIGS = ["C1_ref", "C2_naive", "C3_win_unaware", "C4_proposed"]


@pytest.fixture(scope="module")
def prepared(spark, odd):
    return models.prepare_telemetry(spark, odd).toPandas()


def test_prepared_rows_match_pandas(spark, odd, prepared):
    raw = pd.read_parquet(f"{odd}/cycle_readings.parquet")
    assert len(prepared) == len(raw)
    k = {r.fleet_code: r.k for r in regime_counts(spark.read.parquet(f"{odd}/fleets.parquet")).collect()}
    last = raw.groupby(["fleet_code", "unit_nr"])["time_cycles"].max()
    own = prepared.set_index(["fleet_code", "unit_nr"]).index
    assert (prepared["RUL"].to_numpy() == last.loc[own].to_numpy() - prepared["time_cycles"].to_numpy()).all()
    assert ((prepared["RUL"] <= 30).astype(int) == prepared["label"]).all()
    single = prepared["fleet_code"].map(lambda f: (k.get(f) or 1) <= 1)
    assert (prepared.loc[single, "cond"] == 0).all()
    # Regimes are taken as found; scaling within them is checked sensor by sensor.
    order = [*KEY, "setting_1", "setting_2", "setting_3"]
    conds = prepared.drop_duplicates(order).set_index(order)["cond"]
    raw["cond"] = conds.reindex(pd.MultiIndex.from_frame(raw[order])).to_numpy()
    for sensor in ("s_2", "s_4", "s_11"):
        spread = raw.groupby("fleet_code")[sensor].std()
        for fleet, rows in raw.groupby("fleet_code"):
            want = rows[sensor]
            if spread[fleet] > 1e-6:
                groups = rows.groupby("cond", dropna=True)[sensor]
                want = (rows[sensor] - groups.transform("mean")) / (groups.transform("std") + 1e-9)
                flat = groups.transform("min") == groups.transform("max")
                want = want.mask(flat & rows[sensor].notna(), 0.0)
            got = prepared.loc[prepared["fleet_code"] == fleet, sensor]
            assert np.allclose(np.sort(got), np.sort(want), equal_nan=True, atol=1e-6), (fleet, sensor)


def test_wear_trends_match_pandas(spark, odd, prepared):
    found = {(r.fleet_code, r.sensor): r for r in models.sensor_wear_trends(spark, odd).collect()}
    assert found
    for (fleet, sensor), r in found.items():
        rows = prepared[(prepared["fleet_code"] == fleet) & prepared[sensor].notna()]
        assert r.rows == len(rows)
        for label, value in ((0, r.healthy_mean), (1, r.degraded_mean)):
            part = rows.loc[rows["label"] == label, sensor]
            assert value is None if part.empty else value == pytest.approx(part.mean(), abs=1e-5, nan_ok=True)
        if r.life_corr is not None and np.isfinite(r.life_corr):
            assert r.life_corr == pytest.approx(np.corrcoef(rows[sensor], rows["RUL"])[0, 1], abs=1e-5)


def test_pooled_features_and_fleet_scores(spark, odd):
    rows = spark.read.parquet(f"{odd}/cycle_readings.parquet")
    feats, names = models.pooled_features(rows, ["s_2"])
    assert names == ["s_2", "s_2_rm", "s_2_dl"]
    got = feats.toPandas()
    raw = rows.toPandas().drop_duplicates(["fleet_code", "unit_nr", "time_cycles"], keep=False)
    whole = rows.groupBy("fleet_code", "unit_nr").agg(F.count("*").alias("n"), F.countDistinct("time_cycles").alias("c")).where("n = c")
    for r in whole.orderBy("fleet_code", "unit_nr").limit(5).collect():
        unit = raw[(raw["fleet_code"] == r.fleet_code) & (raw["unit_nr"] == r.unit_nr)].sort_values("time_cycles")["s_2"]
        own = got[got["uid"] == f"{r.fleet_code}_{r.unit_nr}"].sort_values("time_cycles")
        assert np.allclose(own["s_2_rm"], unit.rolling(20, min_periods=1).mean().fillna(0))
        assert np.allclose(own["s_2_dl"], (unit - unit.shift(20)).fillna(0))
    scores = models.score_fleet(spark, odd)
    assert scores.count() == rows.count()
    assert scores.select(*KEY).exceptAll(rows.select(*KEY)).count() == 0
    assert scores.where("score <= 0 or score > 1 or score is null").count() == 0


def test_alarm_episodes(spark):
    flags = [0, 1, 1, None, 1, 0, 1, 0, 0]
    rows = [("A", 1, c + 1, None if f is None else float(f * 10 + c), int(f or 0)) for c, f in enumerate(flags)]
    rows += [("A", 1, 2, 1.5, 0), ("A", 2, 1, 0.0, 0), ("A", 1, 20, None, 0)]
    df = spark.createDataFrame(rows, "fleet_code string, unit_nr long, time_cycles long, score double, label int")
    found = alarm_episodes(df, ["fleet_code"]).orderBy("episode").collect()
    assert [tuple(r)[2:] for r in found] == [(1, 2, 5, 3, 14.0, 18), (2, 7, 7, 1, 16.0, 13)]


def test_merged_document_and_changes(spark, odd):
    docs = pd.read_parquet(f"{odd}/result_docs.parquet").sort_values(["written_at", "doc_id"])
    newest, history = {}, {}
    for doc_id, body in zip(docs.doc_id, docs.body):
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        for fleet, entry in doc.items() if isinstance(doc, dict) else ():
            newest[fleet] = (doc_id, entry)
            for config in CONFIGS:
                if isinstance(entry.get(config), dict):
                    history.setdefault((fleet, config), []).append((doc_id, entry[config].get("auc")))
    merged = {(r.fleet_code, r.config): (r.doc_id, r.auc) for r in reports.results_latest_merge(spark, odd).collect()}
    want = {(f, c): (d, e[c].get("auc")) for f, (d, e) in newest.items() for c in CONFIGS if isinstance(e.get(c), dict)}
    assert merged == want
    written = json.loads(spark.read.text(f"{kept_dir(spark, 'current-results', odd)}/document", wholetext=True).first().value)
    assert {f: (e["keep_sensors"], e["n_win_feats"]) for f, e in written.items()} == {
        f: (e["keep_sensors"], e["n_win_feats"]) for f, (_, e) in newest.items() if f in written
    }
    pivot = {r.fleet_code: [r[c] for c in CONFIGS] for r in reports.auc_pivot(spark, odd).collect()}
    assert pivot == {f: [e[c].get("auc") if isinstance(e.get(c), dict) else None for c in CONFIGS] for f, (_, e) in newest.items()}
    for r in reports.results_changes(spark, odd).collect():
        entries = history[(r.fleet_code, r.config)]
        at = [d for d, _ in entries].index(r.doc_id)
        assert r.previous_doc_id == (entries[at - 1][0] if at else None)
        old, new = entries[at - 1][1] if at else None, entries[at][1]
        assert r.auc_change == (None if old is None or new is None else new - old)


def test_run_log_grows_and_labels_are_trimmed(spark, tmp_path):
    runs = [(1, "\t2 ", 1, 100, 2.0), (1, "2", 2, 100, 1.0)]
    spark.createDataFrame(runs, "sweep_id long, workers string, pass_no int, rows long, elapsed_s double").write.parquet(
        f"{tmp_path}/scoring_runs.parquet"
    )
    for times in (1, 2):
        records = reports.scoring_throughput_log(spark, str(tmp_path)).collect()
        assert [(r.workers, r.time_s, r.throughput_rows_s) for r in records] == [("2", 1.0, 100)]
        log = spark.read.option("header", True).csv(f"{kept_dir(spark, 'run-log', str(tmp_path))}/records")
        assert log.count() == times


def test_numbers_too_large_for_a_double(spark, tmp_path):
    body = '{"A": {"C1_ref": {"auc": 1' + "0" * 400 + ', "n": 1' + "0" * 30 + "}}}"
    docs = spark.createDataFrame([(1, datetime(2026, 1, 1), body)], "doc_id long, written_at timestamp, body string")
    docs.write.parquet(f"{tmp_path}/result_docs.parquet")
    assert [(r.auc, r.n) for r in reports.results_json_scan(spark, str(tmp_path)).collect()] == [(None, None)]


def test_compared_configurations_hold_their_facts(spark, odd):
    rows = spark.read.parquet(f"{odd}/cycle_readings.parquet")
    counts = {r.fleet_code: r["count"] for r in rows.groupBy("fleet_code").count().collect()}
    found = models.compare_all_subsets(spark, odd).collect()
    assert {(r.fleet_code, r.config) for r in found} == {(f, c) for f in counts for c in CONFIGS}
    for r in found:
        assert r.n == counts[r.fleet_code] and r.n_win_feats == 4 * len(r.keep_sensors)
        assert r.keep_sensors == [s for s in SENSORS if s in r.keep_sensors]
