"""Text parsing, the partitioned store, result documents and run logs."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F
from cyclesight.sources import store
from cyclesight.sources.runlog import append_csv, read_csv

GOOD = " ".join(["7", "3", "0.5", "-1e-3", "100"] + [str(i + 0.25) for i in range(21)])


def _lines(spark, values):
    rows = [("incoming/FX1/batch-0/train_FX1.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def test_store_replaces_only_rewritten_fleet_and_prunes(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "fleet_code string, v int")
    store.write_by_fleet(df, path)
    store.write_by_fleet(df.where("fleet_code = 'A'"), path)
    store.write_by_fleet(df.where("fleet_code = 'A'"), path)
    back = sorted((r.fleet_code, r.v) for r in store.read_store(spark, path).collect())
    assert back == [("A", 1), ("A", 2), ("B", 3)]
    one = store.read_fleet(spark, path, "B")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fleet_code" in plan and "= B)" in plan
    assert [r.v for r in one.collect()] == [3]


def test_run_log_round_trip(spark):
    path = tempfile.mkdtemp(prefix="runlog-") + "/log"
    rows = [(1, " 2 ", 1, 100, 1.2345678901234567, "2026-01-01 00:00:00.123456"), (1, "local", 2, 100, None, "2026-01-01 00:00:01.000001")]
    df = spark.createDataFrame(rows, "sweep_id long, workers string, pass_no int, rows long, elapsed_s double, t string").select(
        "sweep_id", "workers", "pass_no", "rows", "elapsed_s", F.to_timestamp("t").alias("started_at"))
    append_csv(df, path)
    append_csv(df, path)
    back = read_csv(spark, path, df.schema).collect()
    assert len(back) == 4
    assert sorted(back) == sorted(df.collect() * 2)


def test_ingest_twice_leaves_the_same_stores(spark, data_root):
    from cyclesight.jobs.ingest import ingest_lines

    root = tempfile.mkdtemp(prefix="ingest-")
    raw = spark.read.parquet(str(data_root / "sf0.001" / "cycle_lines.parquet"))
    first = ingest_lines(spark, raw, f"{root}/typed", f"{root}/quarantine").count()
    bad = spark.read.parquet(f"{root}/quarantine").count()
    again = ingest_lines(spark, raw, f"{root}/typed", f"{root}/quarantine").count()
    assert first == again and spark.read.parquet(f"{root}/quarantine").count() == bad
