"""Detection metrics from one shared score curve.

For each evaluation key (a fleet, a fleet and configuration, ...) rows are
reduced to distinct scores with their positive (``p``) and negative (``q``)
counts, and running totals ``TP`` and ``FP`` are taken in descending score
order.  Every metric is then one aggregate over that curve:

* ROC-AUC, ties counting one half:  sum q * (TP - p/2) / (P * N)
* step-wise average precision:       sum p * TP / (TP + FP) / P
* prevalence threshold (k = P):      the k-th largest score, duplicates counted
  (largest score + 1 when k = 0); flagged rows are those scoring at least it,
  so ties can flag more than k rows
* precision, recall and F1 of those flags, 0 on a zero denominator.

The running totals use ``prefix.running_totals``: exact, and split into
score slices so a large fleet is not summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prefix import running_totals


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def scored_rows(df: DataFrame, score: str = "score") -> DataFrame:
    """Rows that can be ranked: score neither null nor NaN."""
    return df.where(F.col(score).isNotNull() & ~F.isnan(score))


def score_curve(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Distinct scores per key with positives ``pos``, negatives ``neg`` and
    running ``tp_cum``, ``fp_cum`` (rows scoring at least this score), plus the
    key totals ``n_pos``, ``n_neg``."""
    keys = list(keys)
    pts = (
        scored_rows(df, score)
        .groupBy(*keys, F.col(score).alias("score"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
        )
    )
    # -0.0 and 0.0 are one score; normalise so grouping and ordering agree.
    pts = pts.withColumn("score", F.col("score") + F.lit(0.0))
    curve = running_totals(pts, keys, "score", ["pos", "neg"], descending=True, whole="n_")
    return curve.withColumnRenamed("cum_pos", "tp_cum").withColumnRenamed("cum_neg", "fp_cum")


def curve_metrics(curve: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: auc, ap, k, threshold, flagged, tp, precision,
    recall, f1, n and anomaly_rate."""
    keys = list(keys)
    reached = F.col("tp_cum") + F.col("fp_cum") >= F.col("n_pos")
    agg = curve.groupBy(*keys).agg(
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (F.col("tp_cum") - F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos").cast("double") * F.col("tp_cum") / (F.col("tp_cum") + F.col("fp_cum"))).alias("_ap_num"),
        F.max("score").alias("_top"),
        F.max(F.when(reached, F.col("score"))).alias("_thr"),
        F.max_by(F.col("tp_cum"), F.when(reached, F.col("score"))).alias("_tp"),
        F.max_by(F.col("tp_cum") + F.col("fp_cum"), F.when(reached, F.col("score"))).alias("_flagged"),
    )
    k = F.col("n_pos")
    tp = F.when(k > 0, F.col("_tp")).otherwise(F.lit(0)).cast("long")
    flagged = F.when(k > 0, F.col("_flagged")).otherwise(F.lit(0)).cast("long")
    precision = _safe_div(tp, flagged)
    recall = _safe_div(tp, k)
    out = agg.select(
        *keys,
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_auc_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
        .alias("auc"),
        F.when(F.col("n_pos") > 0, F.col("_ap_num") / F.col("n_pos")).otherwise(F.lit(0.0)).alias("ap"),
        k.cast("long").alias("k"),
        F.when(k > 0, F.col("_thr")).otherwise(F.col("_top") + 1).alias("threshold"),
        flagged.alias("flagged"),
        tp.alias("tp"),
        precision.alias("precision"),
        recall.alias("recall"),
        (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n"),
        _safe_div(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")).alias("anomaly_rate"),
    )
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)))


def detection_report(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """auc, ap, precision, recall, f1, n, anomaly_rate per key."""
    m = curve_metrics(score_curve(df, keys, score, label), keys)
    return m.select(*keys, "auc", "ap", "precision", "recall", "f1", "n", "anomaly_rate")


def prevalence_threshold(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    m = curve_metrics(score_curve(df, keys, score, label), keys)
    return m.select(*keys, "k", "threshold")


def flag_anomalies(df: DataFrame, keys: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Every scored row with ``flagged = score >= threshold`` of its key."""
    rows = scored_rows(df, score)
    thr = prevalence_threshold(rows, keys, score, label)
    return rows.join(thr.select(*keys, "threshold"), keys).withColumn(
        "flagged", F.col(score) >= F.col("threshold")
    )


def alarm_episodes(df: DataFrame, keys: list[str], unit: str = "unit_nr", cycle: str = "time_cycles") -> DataFrame:
    """Runs of flagged cycles of each unit, thresholds being those of ``keys``.

    A cycle counts if one of its rows has a score, and as flagged if one is
    flagged.  Cycles without a score neither end a run nor lengthen it.  Returns
    ``episode`` from 1, ``first_cycle``, ``last_cycle``, ``cycles``,
    ``peak_score`` and ``cycles_left``: from the first alarm to the unit's last cycle.
    """
    series = [*keys, unit]
    cycles = flag_anomalies(df, keys).groupBy(*series, cycle).agg(F.max("flagged").alias("_flag"), F.max("score").alias("_peak"))
    order = Window.partitionBy(*series).orderBy(cycle)
    # Cycles of one run have the same number of unflagged cycles before them.
    runs = cycles.withColumn("_run", F.sum((~F.col("_flag")).cast("int")).over(order)).where(F.col("_flag"))
    episodes = runs.groupBy(*series, "_run").agg(
        F.min(cycle).alias("first_cycle"),
        F.max(cycle).alias("last_cycle"),
        F.count(F.lit(1)).alias("cycles"),
        F.max("_peak").alias("peak_score"),
    )
    last = df.groupBy(*series).agg(F.max(cycle).alias("_last"))
    number = F.row_number().over(Window.partitionBy(*series).orderBy("first_cycle"))
    return episodes.join(last, series).select(
        *series,
        number.alias("episode"),
        "first_cycle",
        "last_cycle",
        "cycles",
        "peak_score",
        (F.col("_last") - F.col("first_cycle")).alias("cycles_left"),
    )


def join_labels(scores: DataFrame, labels: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Attach to every score the label of the same key; a score without a
    label fails the job.  Labels of unscored keys are ignored."""
    joined = scores.join(labels.select(*keys, label), keys, "left")
    missing = F.concat(F.lit("no label for scored key "), F.to_json(F.struct(*keys)))
    return joined.withColumn(label, F.when(F.col(label).isNull(), F.raise_error(missing)).otherwise(F.col(label)).cast("int"))
