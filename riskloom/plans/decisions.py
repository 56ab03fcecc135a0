"""Jobs over scored decisions: outcomes, evaluation, shadow traffic and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import evaluation as ev
from riskloom.operators import labels as lb
from riskloom.operators import scored as sc
from riskloom.operators.feature_store import DEFAULT_AS_OF
from riskloom.session import job_dir
from riskloom.sources.tables import add_missing, read_table


def scored_first(spark: SparkSession, base: str) -> DataFrame:
    return lb.first_scorings(read_table(spark, base, "scored_events"))


def attach_labels(spark: SparkSession, base: str, max_delay_days: int = 90) -> DataFrame:
    return lb.attach_labels(scored_first(spark, base), read_table(spark, base, "fraud_labels"), max_delay_days)


def evaluated(spark: SparkSession, base: str, max_delay_days: int = 90) -> DataFrame:
    return attach_labels(spark, base, max_delay_days).where("labelled")


def threshold_metrics(spark: SparkSession, base: str, thresholds=(0.5,)) -> DataFrame:
    return ev.threshold_metrics(evaluated(spark, base), thresholds)


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_curve(evaluated(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return ev.roc_auc(evaluated(spark, base))


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return ev.pr_curve(evaluated(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return ev.average_precision(evaluated(spark, base))


def quality_gate(spark: SparkSession, base: str, min_auc: float = 0.97, min_ap: float = 0.80) -> DataFrame:
    return ev.quality_gate(evaluated(spark, base), min_auc, min_ap)


def highest_risk_events(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    final = lb.final_labels(read_table(spark, base, "fraud_labels"))
    return sc.highest_risk_events(scored_first(spark, base), final, k)


def recent_scored_window(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, hours: float = 1) -> DataFrame:
    return sc.recent_window(read_table(spark, base, "scored_events"), as_of, hours)


def archive_scored_events(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Add the events that the archive at ``path`` lacks, by event date, and return all of it.

    Without ``path`` a new archive is made.
    """
    rows = sc.archive_rows(read_table(spark, base, "scored_events"))
    return add_missing(rows, path or job_dir(spark, "archive"), ["event_date", "event_id"], ("event_date",))


def shadow_comparison(spark: SparkSession, base: str) -> DataFrame:
    return sc.shadow_comparison(read_table(spark, base, "shadow_results"), scored_first(spark, base))


def sample_traffic(spark: SparkSession, base: str, rate: float = 0.25, salt: str = "shadow") -> DataFrame:
    return sc.sample_traffic(read_table(spark, base, "scored_events"), rate, salt)


def flag_rate_ema(spark: SparkSession, base: str) -> DataFrame:
    return sc.flag_rate_ema(read_table(spark, base, "scored_events"))


def ensemble_score(spark: SparkSession, base: str, weight: float = 0.3) -> DataFrame:
    return sc.ensemble_score(read_table(spark, base, "scored_events"), weight)


def rethreshold_decisions(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    return sc.rethreshold_decisions(read_table(spark, base, "scored_events"), threshold)


def score_parity(spark: SparkSession, base: str, tolerance: float = 1e-4) -> DataFrame:
    return sc.score_parity(read_table(spark, base, "scored_events"), tolerance)


def shadow_promotion(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, min_shadow_seconds: float = 1800,
                     max_auc_drop: float = 0.01, record_path: str | None = None) -> DataFrame:
    """Verdict per staging model: wait, hold, promote or block, from shadow and primary scores
    on the same labelled events.  They are added to the table at ``record_path`` (a new one if not given)."""
    from pyspark.sql import functions as F
    from riskloom.functions.columns import earliest_row
    from riskloom.operators.feature_store import ts_lit
    a = ts_lit(as_of)
    versions = read_table(spark, base, "model_versions").where(F.col("alias") == "staging")
    shadow = read_table(spark, base, "shadow_results").where(
        F.timestamp_micros(F.round(F.col("timestamp") * 1e6).cast("long")) < a)
    first_shadow = earliest_row(shadow, ["shadow_model_version", "event_id"], ["timestamp", "shadow_score"])
    labels = lb.labels_before(read_table(spark, base, "fraud_labels"), as_of)
    prim = scored_first(spark, base).select("event_id", "fraud_score")
    ev_rows = (first_shadow.join(labels, "event_id").join(prim, "event_id")
               .select(F.col("shadow_model_version").alias("version"), "shadow_score", "fraud_score", "label"))
    cand = ev.roc_auc(ev_rows.select(F.col("version").alias("model_version"), F.col("shadow_score")
                                     .alias("fraud_score"), "label")).select(
        F.col("model_version").alias("version"), F.col("auc").alias("candidate_auc"))
    basel = ev.roc_auc(ev_rows.select(F.col("version").alias("model_version"), "fraud_score", "label")).select(
        F.col("model_version").alias("version"), F.col("auc").alias("baseline_auc"))
    n = ev_rows.groupBy("version").agg(F.count(F.lit(1)).alias("n_labelled"))
    j = versions.join(n, "version", "left").join(cand, "version", "left").join(basel, "version", "left")
    secs = (F.unix_micros(a) - F.unix_micros("registered_at")) / F.lit(1e6)
    verdict = (F.when(secs < min_shadow_seconds, F.lit("wait")).when(F.col("candidate_auc").isNull(), F.lit("hold"))
               .when(F.col("candidate_auc") >= F.col("baseline_auc") - F.lit(max_auc_drop), F.lit("promote"))
               .otherwise(F.lit("block")))
    out = j.select("version", secs.alias("shadow_seconds"),
                   F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"),
                   "candidate_auc", "baseline_auc", verdict.alias("verdict"))
    record = add_missing(out.withColumn("decided_at", a), record_path or job_dir(spark, "promotions"), ["version", "decided_at"])
    return record.where(F.col("decided_at") == a).select(*out.columns)
