"""Jobs turning delivered text into the typed, fleet-partitioned store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, lines, readings, work_dir
from ..sources import store, text
from ..spec import DEFAULT

TYPED = list(DEFAULT.columns)
KEY = ["fleet_code", "unit_nr", "time_cycles"]
# Names of so many units, about 50 MB, are broadcast to the stored rows.
MAX_BROADCAST_UNITS = 1_000_000


def text_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-blank delivered line as 26 positional typed columns."""
    return text.text_scan(lines(spark, tables))


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered lines that cannot become telemetry rows, with the reason."""
    return text.quarantine(text.parse_lines(lines(spark, tables)))


def ingest_lines(spark: SparkSession, raw: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Parse ``raw`` lines and store valid rows and quarantined lines, each
    partitioned by fleet, replacing all fleets delivered and no others; running
    it again on the same delivery leaves both stores unchanged.  A fleet whose
    corrected delivery has no bad lines left loses its old quarantine.  Returns
    the typed store."""
    delivered = raw.select(text.fleet_from_path("source_file").alias(DEFAULT.fleet)).distinct()
    # Parsed once, written twice (quarantine and store): keep the parse.
    parsed = text.parse_lines(raw).persist()
    try:
        store.replace_fleets(text.quarantine(parsed, with_fleet=True), delivered, quarantine_path)
        store.replace_fleets(text.valid_rows(parsed), delivered, store_path)
    finally:
        parsed.unpersist()
    typed = store.read_delivered(spark, store_path, text.valid_rows(parsed).schema)
    return typed.select("source_file", "line_no", *TYPED)


def ingest_telemetry_text(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the delivered text, quarantine bad lines, store the typed rows
    partitioned by fleet and read the stored table back.  Re-running gives
    the same store: each fleet's folder is replaced, not appended to."""
    root = work_dir(spark, "ingest")
    return ingest_lines(spark, lines(spark, tables), f"{root}/telemetry", f"{root}/quarantine")


def merged_readings(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored readings brought up to date with delivered lines.

    A delivered key replaces all its stored copies by its last valid line: by
    arrival, then by file name, then by line.  Rows of units that weren't delivered
    stay where they are: only the others are shuffled to be compared by key.
    """
    arrivals = raw.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    valid = text.valid_rows(text.parse_lines(raw)).join(arrivals, "source_file")
    last = F.max_by(F.struct(*[c for c in TYPED if c not in KEY]), F.struct("received_at", "source_file", "line_no"))
    latest = cut_lineage(valid.groupBy(*KEY).agg(last.alias("row")).select(*KEY, "row.*").select(*TYPED))
    series, keys, stored = list(DEFAULT.series), latest.select(*KEY), stored.select(*TYPED)
    units = cut_lineage(keys.select(*series).distinct())
    if units.count() > MAX_BROADCAST_UNITS:
        return stored.join(keys, KEY, "left_anti").unionByName(latest)
    units = F.broadcast(units)
    delivered = stored.join(units, series, "left_semi").join(keys, KEY, "left_anti")
    return stored.join(units, series, "left_anti").unionByName(delivered).unionByName(latest)


def merge_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Replace stored readings that were delivered again, add new ones and keep
    the rest; only the folders of delivered fleets are rewritten."""
    path, stored = _stored(spark, tables)
    raw = lines(spark, tables)
    store.write_by_fleet(text.quarantine(text.parse_lines(raw), with_fleet=True), work_dir(spark, "merge-quarantine"))
    delivered = raw.select(text.fleet_from_path("source_file").alias(DEFAULT.fleet)).distinct()
    touched = stored.join(delivered, DEFAULT.fleet, "left_semi")
    store.write_by_fleet(merged_readings(touched, raw), path)
    return store.read_store(spark, path, TYPED, schema=stored.schema)


def union_subsets(spark: SparkSession, tables: str) -> DataFrame:
    """Stored telemetry and newly parsed deliveries stacked by column name."""
    stored = readings(spark, tables).select(*TYPED).withColumn("origin", F.lit("stored"))
    parsed = text.valid_rows(text.parse_lines(lines(spark, tables))).select(*TYPED).withColumn("origin", F.lit("lines"))
    return stored.unionByName(parsed).select("origin", *TYPED)


def _stored(spark: SparkSession, tables: str) -> tuple[str, DataFrame]:
    r = readings(spark, tables)
    path = work_dir(spark, "telemetry-store")
    store.write_by_fleet(r, path)
    return path, r


def parquet_sink(spark: SparkSession, tables: str, fleet: str = "FLT149") -> DataFrame:
    """Store all telemetry by fleet, rewrite one fleet, read everything back:
    the rewritten fleet appears once and the others are untouched."""
    path, r = _stored(spark, tables)
    store.write_by_fleet(r.where(F.col("fleet_code") == fleet), path)
    return store.read_store(spark, path, TYPED, schema=r.schema)


def parquet_scan(spark: SparkSession, tables: str, fleet: str = "FLT149") -> DataFrame:
    """Read one fleet back from the partitioned store (its folder only)."""
    path, r = _stored(spark, tables)
    return store.read_fleet(spark, path, fleet, TYPED, schema=r.schema)
