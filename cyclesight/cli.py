"""Command-line entry points.

``run-all``      run the four detector configurations on every fleet and
                 write the nested results document.
``run-text``     go from a folder of text files ``train_<fleet>.txt`` to the
                 results document and the mean metrics per configuration.
``score-sweep``  fleet-wide per-series scoring for throughput sweeps: build
                 the pooled rolling features once (checkpointed), time three
                 scoring passes, and append one record (workers, rows, best
                 time, rows per second) to a CSV run log.

All use the session configured by ``spark-submit`` (master, memory, and
``spark.checkpoint.dir`` for shared storage).
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from .jobs import models
from .operators.forest import isolation_forest
from .operators.profile import informative_sensors
from .session import cut_lineage, readings
from .sources.results import config_means
from .sources.runlog import RUN_RECORD, append_csv


def run_all(spark: SparkSession, tables: str, out: str) -> None:
    report = models.compare_all_subsets(spark, tables, out)
    report.select("fleet_code", "config", "auc", "ap", "f1").orderBy("fleet_code", "config").show(200, False)


def run_text(spark: SparkSession, folder: str, fleet_catalog: str, out: str) -> None:
    entries = models.detect_text_folder(spark, folder, spark.read.parquet(fleet_catalog), out)
    config_means(entries).orderBy("config").show(truncate=False)


def score_sweep(spark: SparkSession, tables: str, log: str, workers: str, passes: int = 3) -> dict:
    r = readings(spark, tables)
    keep = list(informative_sensors(r, by=()).first()["keep_sensors"])
    feats, names = models.pooled_features(r, keep)
    feats = cut_lineage(feats)
    rows = feats.count()
    times = []
    for _ in range(passes):
        t0 = time.time()
        isolation_forest(feats, ["uid"], names, ["uid"], materialise=False).write.format("noop").mode("overwrite").save()
        times.append(time.time() - t0)
    best = min(times)
    record = {"workers": workers, "rows": rows, "time_s": round(best, 2), "throughput_rows_s": int(rows / best)}
    # One record: one part file with its header line.
    append_csv(spark.createDataFrame([record], RUN_RECORD).coalesce(1), log)
    return record


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cyclesight")
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("run-all", help="all detector configurations on every fleet")
    a.add_argument("--tables", required=True, help="folder holding cycle_readings.parquet and fleets.parquet")
    a.add_argument("--out", required=True, help="folder for the results document")
    t = sub.add_parser("run-text", help="from text files to the results document")
    t.add_argument("--text", required=True, help="folder of files named train_<fleet>.txt")
    t.add_argument("--fleets", required=True, help="Parquet table with fleet_code and regime_count")
    t.add_argument("--out", required=True, help="folder for the stored telemetry, the quarantine and the results")
    s = sub.add_parser("score-sweep", help="timed per-series scoring passes")
    s.add_argument("--tables", required=True)
    s.add_argument("--log", required=True, help="CSV run-log folder (appended to)")
    s.add_argument("--workers", default="local", help="label recorded for this run")
    s.add_argument("--passes", type=int, default=3)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cyclesight-{args.command}").getOrCreate()
    if args.command == "run-all":
        run_all(spark, args.tables, args.out)
    elif args.command == "run-text":
        run_text(spark, args.text, args.fleets, args.out)
    else:
        print(score_sweep(spark, args.tables, args.log, args.workers, args.passes))
    spark.stop()


if __name__ == "__main__":
    main()

