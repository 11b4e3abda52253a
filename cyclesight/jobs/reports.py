"""Jobs over stored result documents and scoring-throughput logs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import asof_join
from ..session import kept_dir, result_docs, scoring_runs, work_dir
from ..sources import results as R
from ..sources.runlog import RUN_RECORD, append_csv, read_csv

METRIC_COLS = ["auc", "ap", "precision", "recall", "f1", "n", "anomaly_rate"]
log = logging.getLogger(__name__)


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return R.parse_documents(result_docs(spark, tables))


def results_json_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Stored documents flattened to (document, fleet, configuration) rows."""
    return R.flatten_entries(_parsed(spark, tables)).select("doc_id", "fleet_code", "config", *METRIC_COLS)


def invalid_result_docs(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that are not strict JSON or not a JSON object."""
    return R.invalid_documents(_parsed(spark, tables))


def results_latest_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Each fleet's entries from its most recent valid document.  The merged
    document is also written as nested JSON, always to the same place: a later
    run changes only the fleets that have a newer source."""
    current = R.current_entries(_parsed(spark, tables))
    R.write_document(R.document_entries(current), f"{kept_dir(spark, 'current-results', tables)}/document")
    return current.select("fleet_code", "config", "doc_id", "written_at", *METRIC_COLS)


def config_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean AUC, AP and F1 per configuration over the fleets' current entries."""
    return R.config_means(R.current_entries(_parsed(spark, tables)))


def results_report(spark: SparkSession, tables: str) -> DataFrame:
    """Mean AUC, AP and F1 per configuration over every stored entry.  The
    flattened entries are kept as a table for charts, beside a count of the
    documents that could not be read, which is also logged."""
    parsed = _parsed(spark, tables)
    root = kept_dir(spark, "result-entries", tables)
    entries = R.flatten_entries(parsed)
    entries.write.mode("overwrite").parquet(f"{root}/entries")
    counts = parsed.agg(F.count("*").alias("documents"), F.count("reason").alias("unreadable"))
    counts.write.mode("overwrite").parquet(f"{root}/documents")
    documents, unreadable = counts.first()
    if unreadable:
        log.warning("%d of %d result documents can't be read", unreadable, documents)
    return R.config_means(entries, count_name="entries", prefix="mean_")


def results_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored result against the one before it for the same fleet and
    configuration, to catch regressions and results that don't reproduce."""
    return R.entry_changes(R.flatten_entries(_parsed(spark, tables)))


def sweep_results_asof(spark: SparkSession, tables: str) -> DataFrame:
    """Each scoring sweep with the readable results document that was current when it started."""
    sweeps = scoring_runs(spark, tables).groupBy("sweep_id").agg(F.min("started_at").alias("started_at"))
    documents = _parsed(spark, tables).where(F.col("reason").isNull()).select("doc_id", "written_at")
    paired = asof_join(sweeps, documents, time="started_at", since="written_at", tie="doc_id")
    return paired.select("sweep_id", "started_at", "doc_id", "written_at")


def auc_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Current AUC of the four configurations side by side, per fleet; a
    fleet whose latest document holds no configuration gets a row of nulls."""
    parsed = _parsed(spark, tables)
    fleets = R.latest_sources(parsed).select("fleet_code")
    return fleets.join(R.auc_pivot(R.current_entries(parsed)), "fleet_code", "left")


def run_records(runs: DataFrame) -> DataFrame:
    """One record per (sweep, trimmed worker label) with a timed pass: the
    best time to 2 places (halves to even) and rows per second from the
    unrounded best."""
    runs = runs.withColumn("workers", F.regexp_replace("workers", r"^\s+|\s+$", ""))
    timed = runs.where(F.col("elapsed_s").isNotNull())
    agg = timed.groupBy("sweep_id", "workers").agg(
        F.max("rows").cast("long").alias("rows"),
        F.min("elapsed_s").alias("_best"),
        F.count(F.lit(1)).cast("long").alias("passes"),
    )
    return agg.select(
        "sweep_id",
        "workers",
        "rows",
        F.bround("_best", 2).alias("time_s"),
        F.floor(F.col("rows") / F.col("_best")).cast("long").alias("throughput_rows_s"),
        "passes",
    )


def throughput_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Best time and rows per second per timed run, with the pass count."""
    return run_records(scoring_runs(spark, tables))


def scoring_throughput_log(spark: SparkSession, tables: str, log_path: str | None = None) -> DataFrame:
    """Append one record per run to the CSV run log and return the records.
    Every run over the same tables appends to the same log."""
    records = run_records(scoring_runs(spark, tables)).drop("passes")
    path = log_path or f"{kept_dir(spark, 'run-log', tables)}/records"
    append_csv(records.select("workers", "rows", "time_s", "throughput_rows_s"), path)
    return records


def run_log_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Write the run log from the timed passes, then read it with its explicit schema."""
    path = work_dir(spark, "run-log")
    scoring_throughput_log(spark, tables, path)
    return read_csv(spark, path, RUN_RECORD)


def run_log_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append the timing log to a CSV folder twice and read it back exactly."""
    runs = scoring_runs(spark, tables)
    path = work_dir(spark, "timing-log")
    append_csv(runs, path)
    append_csv(runs, path)
    return read_csv(spark, path, runs.schema)


def scaling_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Run records in numeric order of the worker count ('local' counts as 0)."""
    rec = run_records(scoring_runs(spark, tables)).drop("passes")
    workers_n = F.when(F.col("workers").rlike("^[0-9]+$"), F.col("workers").try_cast("int")).otherwise(F.lit(0))
    out = rec.withColumn("workers_n", F.coalesce(workers_n, F.lit(0)).cast("int"))
    return out.select("sweep_id", "workers", "workers_n", "rows", "time_s", "throughput_rows_s").orderBy(
        "sweep_id", "workers_n", "workers"
    )
