"""Jobs that fit models: operating regimes, preparation, isolation forests,
the four detector configurations, and the fleet-wide per-series scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import row_key, sanitize, series_uid
from ..operators import approx as A
from ..operators.broadcasting import maybe_broadcast
from ..operators.change_points import sensor_change_points as _change_points
from ..operators.covariance import covariance_scores
from ..operators.curve import detection_report
from ..operators.forest import isolation_forest
from ..operators.profile import informative_sensors
from ..operators.regimes import assign_regimes, fit_regimes, regime_counts
from ..operators.scaling import kept_flags, map_sensors
from ..operators.scaling import regime_statistics as _regime_statistics
from ..operators.windows import series_window_features
from ..plans import detectors as D
from ..plans.deliveries import fit_detector, score_deliveries
from ..plans.prepare import prepare_telemetry as _prepare
from ..session import cut_lineage, fleets, kept_dir, readings, work_dir
from ..session import lines as lines_table
from ..sources import results as R
from ..sources import text
from ..spec import CONFIGS, SENSORS
from .ingest import ingest_lines

KEY3 = ["fleet_code", "unit_nr", "time_cycles"]
REPORT = ["auc", "ap", "precision", "recall", "f1", "n", "anomaly_rate"]


def _keep(df: DataFrame, name: str, tables: str) -> DataFrame:
    """Store fitted values where later runs over the same tables find them."""
    path = f"{kept_dir(df.sparkSession, name, tables)}/current"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def operating_regimes(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading's operating regime: nearest of its fleet's k-means centres."""
    r = readings(spark, tables)
    counts = regime_counts(fleets(spark, tables))
    centres = fit_regimes(r, counts)
    return assign_regimes(r, centres, counts).select(*KEY3, "cond")


def regime_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Fitted regime centres per fleet, numbered in lexicographic order, with
    their assigned rows; stored for assigning later deliveries."""
    r = readings(spark, tables)
    centres = fit_regimes(r, regime_counts(fleets(spark, tables)))
    return _keep(centres, "regime-centres", tables)


def regime_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, sample deviation, constant flag and null count per fleet, regime
    and sensor, stored so later deliveries can be scaled alike."""
    r = readings(spark, tables)
    counts = regime_counts(fleets(spark, tables))
    centres = regime_centroids(spark, tables)
    assigned = assign_regimes(r, centres, counts, single_regime_zero=False).where(F.col("cond").isNotNull())
    stats = _regime_statistics(assigned, ["fleet_code", "cond"])
    return _keep(stats, "regime-statistics", tables)


def prepare_telemetry(spark: SparkSession, tables: str) -> DataFrame:
    """Labels, kept sensors, regimes, z-scores, keys and buckets, per fleet;
    the regime centres are stored for reuse."""
    prepared = _prepare(readings(spark, tables), fleets(spark, tables))
    _keep(prepared.centres, "regime-centres", tables)
    return prepared.rows


def _raw_forest(spark: SparkSession, tables: str, group_of) -> DataFrame:
    r = readings(spark, tables)
    rows = r.select(
        *KEY3,
        row_key("unit_nr", "time_cycles").alias("row_id"),
        *[sanitize(s, "zero").alias(s) for s in SENSORS],
    )
    rows, group = group_of(rows)
    # A projection of one scan: cheaper to read again than to store.
    return isolation_forest(rows, group, list(SENSORS), [*KEY3, "row_id"], materialise=False)


def global_isolation_forest(spark: SparkSession, tables: str) -> DataFrame:
    """One forest per whole fleet on the 21 sensors, scoring all its rows."""
    return _raw_forest(spark, tables, lambda df: (df, ["fleet_code"]))


def grouped_isolation_forest(spark: SparkSession, tables: str) -> DataFrame:
    """One forest per (fleet, unit mod 4), scoring that group's rows."""
    return _raw_forest(
        spark, tables, lambda df: (df.withColumn("_bucket", F.pmod("unit_nr", F.lit(4))), ["fleet_code", "_bucket"])
    )


def series_isolation_forest(spark: SparkSession, tables: str) -> DataFrame:
    """One forest per unit history, returning the rows' own keys."""
    return _raw_forest(spark, tables, lambda df: (df, ["fleet_code", "unit_nr"]))


def _prepared(spark: SparkSession, tables: str, fleet: str | None = None):
    r = readings(spark, tables)
    if fleet is not None:
        r = r.where(F.col("fleet_code") == F.lit(fleet))
    return _prepare(r, fleets(spark, tables))


def _detect(spark: SparkSession, tables: str, config: str) -> DataFrame:
    return D.detect(_prepared(spark, tables), config).select("fleet_code", *REPORT)


def detect_global(spark: SparkSession, tables: str) -> DataFrame:
    """C1: one forest per fleet on the kept, z-scored sensors; metrics per fleet."""
    return _detect(spark, tables, "C1_ref")


def detect_row_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """C2: a forest per fleet and row-hash bucket; metrics per fleet."""
    return _detect(spark, tables, "C2_naive")


def detect_bucket_windows(spark: SparkSession, tables: str) -> DataFrame:
    """C3: rolling features inside row-hash buckets, a forest per bucket."""
    return _detect(spark, tables, "C3_win_unaware")


def detect_series_windows(spark: SparkSession, tables: str) -> DataFrame:
    """C4: rolling features inside each unit's history, a forest per bucket of whole units."""
    return _detect(spark, tables, "C4_proposed")


def compare_detectors(spark: SparkSession, tables: str, fleet: str = "FLT149") -> DataFrame:
    """The four configurations on one fleet, with its kept sensors and window feature count."""
    report = D.compare(_prepared(spark, tables, fleet))
    return report.select("config", *REPORT, "keep_sensors", "n_win_feats")


def compare_all_subsets(spark: SparkSession, tables: str, document_path: str | None = None) -> DataFrame:
    """The four configurations on every fleet, each with its own sensors,
    regimes and forests; writes the nested results document."""
    report = cut_lineage(D.compare(_prepared(spark, tables)))
    R.write_document(R.document_entries(report), document_path or work_dir(spark, "results-document"))
    return report.select("fleet_code", "config", *REPORT, "keep_sensors", "n_win_feats")


def detect_text_folder(spark: SparkSession, folder: str, fleet_catalog: DataFrame, out: str) -> DataFrame:
    """From delivered text files to detection metrics: ingest all files
    ``train_<fleet>.txt`` below ``folder``, run the four configurations on every
    fleet, write the results document and return its entries as read back.

    ``out`` gets the folders ``telemetry``, ``quarantine`` and ``results``.
    """
    rows = ingest_lines(spark, text.read_text_files(spark, folder), f"{out}/telemetry", f"{out}/quarantine")
    report = cut_lineage(D.compare(_prepare(rows, fleet_catalog)))
    R.write_document(R.document_entries(report), f"{out}/results")
    entries = R.read_document(spark, f"{out}/results")
    return entries.select("fleet_code", "config", *REPORT, "keep_sensors", "n_win_feats")


def sensor_wear_trends(spark: SparkSession, tables: str) -> DataFrame:
    """How each kept sensor's scaled readings follow wear, per fleet: their
    correlation with remaining life, and their means in healthy and in degraded
    cycles."""
    prepared = _prepare(readings(spark, tables), fleets(spark, tables))
    values = F.explode(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("z")) for s in SENSORS])).alias("_v")
    rows = prepared.rows.join(prepared.keep, "fleet_code").select("fleet_code", "RUL", "label", "keep_sensors", values)
    rows = rows.select("fleet_code", "RUL", "label", "keep_sensors", "_v.*").where(F.array_contains("keep_sensors", F.col("sensor")))
    used = F.col("z").isNotNull()
    life = F.when(used, F.col("RUL").cast("double"))
    trends = rows.groupBy("fleet_code", "sensor").agg(
        F.count("z").alias("rows"),
        ((F.min("z") < F.max("z")) & (F.min(life) < F.max(life))).alias("_varies"),
        F.covar_pop("z", life).alias("_together"),
        (F.stddev_pop("z") * F.stddev_pop(life)).alias("_apart"),
        F.round(F.avg(F.when(F.col("label") == 0, F.col("z"))), 6).alias("healthy_mean"),
        F.round(F.avg(F.when(F.col("label") == 1, F.col("z"))), 6).alias("degraded_mean"),
    )
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("_together", "_apart")))
    corr = F.round(F.when(F.col("_varies"), corr), 6).alias("life_corr")
    return trends.select("fleet_code", "sensor", "rows", corr, "healthy_mean", "degraded_mean")


def results_json_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Run every fleet, write the nested results document, and return it
    read back from storage as text (one JSON object)."""
    path = work_dir(spark, "results-document")
    compare_all_subsets(spark, tables, path)
    return spark.read.text(path)


def detection_lead_time(spark: SparkSession, tables: str) -> DataFrame:
    """Per unit, the first cycle the flagship detector flags and how many
    cycles before the unit's last recorded cycle that alarm came."""
    return D.lead_time(_prepared(spark, tables), "C4_proposed")


def anomaly_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading that the flagship detector flags, with each kept sensor's share in its score."""
    return D.explain_alarms(_prepared(spark, tables))


def covariance_detector(spark: SparkSession, tables: str) -> DataFrame:
    """A baseline without trees: metrics per fleet of each reading's distance from
    the fleet's usual joint sensor behaviour."""
    prepared = _prepared(spark, tables)
    rows = cut_lineage(prepared.masked.select("fleet_code", "label", *[sanitize(s, "zero").alias(s) for s in SENSORS]))
    scores = covariance_scores(rows, "fleet_code", list(SENSORS)).select("fleet_code", "label", "score")
    return detection_report(cut_lineage(scores), ["fleet_code"])


def sensor_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """When each kept sensor of a unit shifted to a new level, and by how much."""
    prepared = _prepared(spark, tables)
    kept = prepared.rows.join(maybe_broadcast(kept_flags(prepared.keep, SENSORS)), "fleet_code")
    columns = [*KEY3, *SENSORS]
    return _change_points(map_sensors(kept, SENSORS, lambda x, i: F.when(F.col("_kept")[i], x), columns))


def tagged_config_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Row-level scores of all four configurations beside each row's label."""
    scores = D.config_scores(_prepared(spark, tables), CONFIGS)
    return scores.select("fleet_code", "unit_nr", "time_cycles", "row_id", "config", "score", "label")


def pooled_features(df: DataFrame, keep: list[str]) -> tuple[DataFrame, list[str]]:
    """Per-series rolling mean and 20-row delta of the kept sensors, made
    finite with infinities clamped, keyed by ``uid``."""
    df = df.withColumn("uid", series_uid("fleet_code", "unit_nr"))
    feats = series_window_features(df, keep, stats=("rm", "dl"), series=("uid",), finite="clamp")
    names = [*keep, *[f"{c}_{s}" for c in keep for s in ("rm", "dl")]]
    return feats.select("uid", *KEY3, *names), names


def score_fleet(spark: SparkSession, tables: str) -> DataFrame:
    """Pool every fleet, select sensors over the pool, build per-series
    rolling features and score each series with its own forest."""
    r = readings(spark, tables)
    keep_row = informative_sensors(r, by=()).first()
    keep = list(keep_row["keep_sensors"]) if keep_row else []
    feats, names = pooled_features(r, keep)
    # The windows leave each series together in one partition: its forest is fitted there.
    scores = isolation_forest(feats, ["uid"], names, ["uid", *KEY3], clustered=True)
    return scores.select("uid", *KEY3, "score")


def stored_detector(spark: SparkSession, tables: str) -> str:
    """Fit the detector on all stored readings and return the folder that holds it."""
    path = f"{work_dir(spark, 'detector')}/fitted"
    fit_detector(readings(spark, tables), fleets(spark, tables), path)
    return path


def score_new_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid delivered line with its anomaly score under the detector of
    the stored readings, and whether that reaches its fleet's threshold."""
    delivered = cut_lineage(text.valid_rows(text.parse_lines(lines_table(spark, tables))))
    return score_deliveries(delivered, fleets(spark, tables), stored_detector(spark, tables))


def approx_sensor_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of every sensor per fleet."""
    return A.sensor_quantiles(readings(spark, tables))


def approx_fleet_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct units and exact rows per fleet."""
    return A.fleet_counts(readings(spark, tables))


def regime_drift(spark: SparkSession, tables: str) -> DataFrame:
    """How far newly delivered readings move from the stored regime
    statistics: the delivered text is parsed, assigned to the stored regime
    centres of its fleet, and per (fleet, regime, sensor) its mean is
    compared with the stored mean in units of the stored deviation."""
    counts = regime_counts(fleets(spark, tables))
    # Centres and statistics are fitted on the stored readings and kept; deliveries only read them.
    reference = regime_statistics(spark, tables)
    centres = spark.read.parquet(f"{kept_dir(spark, 'regime-centres', tables)}/current")
    delivered = text.valid_rows(text.parse_lines(lines_table(spark, tables)))
    delivered = delivered.where(~(F.isnan("setting_1") | F.isnan("setting_2") | F.isnan("setting_3")))
    placed = assign_regimes(delivered, centres, counts, single_regime_zero=False).where(F.col("cond").isNotNull())
    finite = {s: F.when(~F.isnan(s) & (F.abs(F.col(s)) != F.lit(float("inf"))), F.col(s)) for s in SENSORS}
    new = placed.groupBy("fleet_code", "cond").agg(
        *[F.avg(finite[s]).alias(f"mean__{s}") for s in SENSORS],
        *[F.count(finite[s]).alias(f"n__{s}") for s in SENSORS],
    )
    new_long = new.select(
        "fleet_code",
        "cond",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(f"mean__{s}").alias("new_mean"), F.col(f"n__{s}").alias("new_n")) for s in SENSORS])
        ).alias("_s"),
    ).select("fleet_code", "cond", "_s.*")
    joined = new_long.join(reference, ["fleet_code", "cond", "sensor"], "inner")
    shift = F.when(F.col("stddev") > 0, (F.col("new_mean") - F.col("mean")) / F.col("stddev"))
    return joined.select(
        "fleet_code",
        "cond",
        "sensor",
        F.col("new_n").cast("long").alias("new_n"),
        "new_mean",
        F.col("mean").alias("stored_mean"),
        F.col("stddev").alias("stored_stddev"),
        shift.alias("mean_shift"),
    )
