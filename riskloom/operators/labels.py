"""Delayed fraud outcomes: resolving corrected reports and attaching them to decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import earliest_row
from riskloom.functions.ordered import percentiles


def _report_order():
    # The latest report wins; on equal report times a fraud label (1) wins.
    return F.struct("reported_at", "label")


def final_labels(labels: DataFrame, as_of=None) -> DataFrame:
    """Per event: label of its latest report (ties: 1), that report's time, the first report time
    and the number of distinct reports, counting reports with reported_at <= as_of."""
    from riskloom.operators.feature_store import ts_lit
    reports = labels.dropDuplicates()
    if as_of is not None:
        reports = reports.where(F.col("reported_at") <= ts_lit(as_of))
    return (reports.groupBy("event_id")
            .agg(F.max_by("label", _report_order()).alias("label"),
                 F.max("reported_at").alias("reported_at"),
                 F.min("reported_at").alias("first_reported_at"),
                 F.count(F.lit(1)).alias("n_reports")))


def labels_before(labels: DataFrame, as_of) -> DataFrame:
    """Per event the label of its latest report strictly before ``as_of`` (ties: 1)."""
    from riskloom.operators.feature_store import ts_lit
    return (labels.where(F.col("reported_at") < ts_lit(as_of))
            .groupBy("event_id").agg(F.max_by("label", _report_order()).alias("label")))


def first_scorings(scored: DataFrame) -> DataFrame:
    """One row per event: its earliest scoring (ties: the faster one)."""
    return earliest_row(scored, ["event_id"], ["scored_at", "inference_latency_ms"])


def attach_labels(scored_first: DataFrame, labels: DataFrame, max_delay_days: int = 90) -> DataFrame:
    """Decisions with the latest outcome reported within ``max_delay_days`` of the event."""
    lab = labels.select("event_id", "label", "reported_at")
    s = scored_first.select("event_id", "timestamp", "fraud_score", "is_fraud", "model_version")
    joined = s.join(lab, "event_id", "left")
    in_time = F.col("reported_at") <= F.col("timestamp") + F.make_dt_interval(F.lit(max_delay_days))
    # max_by skips rows whose ordering value is null, so late reports drop out here.
    out = (joined.groupBy("event_id")
           .agg(F.first("timestamp").alias("timestamp"),
                F.first("fraud_score").alias("fraud_score"),
                F.first("is_fraud").alias("is_fraud"),
                F.first("model_version").alias("model_version"),
                F.max_by("label", F.when(in_time, _report_order())).alias("label")))
    return out.withColumn("labelled", F.col("label").isNotNull())


def unlabelled_after(attached: DataFrame) -> DataFrame:
    """Decisions still without an outcome once the allowed delay has passed."""
    return attached.where(~F.col("labelled"))


def label_delay_stats(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Report delay in hours per (source, label): count, median, 95th percentile and maximum."""
    reports = labels.dropDuplicates()
    j = reports.join(tx.select("event_id", F.col("timestamp").alias("_t")), "event_id")
    delay = (F.unix_micros("reported_at") - F.unix_micros("_t")) / F.lit(3_600_000_000.0)
    keys = ["source", "label"]
    delays = j.select(*keys, delay.alias("d"))
    ranked = percentiles(delays, keys, "d", [0.5, 0.95])
    return delays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("max_h")).join(ranked, keys).select(
        *keys, "n", F.col("q")[0].alias("p50_h"), F.col("q")[1].alias("p95_h"), "max_h")
