"""Drift, target-stability and data-quality jobs over the scoring archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import drift as dr
from riskloom.operators import health
from riskloom.operators.feature_store import DEFAULT_AS_OF, ts_lit
from riskloom.operators.labels import first_scorings
from riskloom.plans.decisions import flag_rate_ema, scored_first
from riskloom.session import checkpointed, job_dir
from riskloom.sources.tables import read_table

BASE = (dr.BASE_START, dr.BASE_END)
CUR = (dr.CUR_START, dr.CUR_END)


def windows(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> tuple[DataFrame, DataFrame]:
    rows = scored_first(spark, base)
    return dr.in_period(rows, *baseline), dr.in_period(rows, *current)


def numeric_drift(spark: SparkSession, base: str, baseline=BASE, current=CUR, min_effect: float = 0.0) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    return dr.numeric_drift(b, c, min_effect=min_effect)


def approx_numeric_drift(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    return dr.approx_numeric_drift(b, c)


def categorical_drift(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    return dr.categorical_drift(b, c)


def target_psi(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    return dr.target_psi(b, c)


def data_quality_profile(spark: SparkSession, base: str, current=CUR) -> DataFrame:
    return dr.data_quality_profile(dr.in_period(scored_first(spark, base), *current))


def drift_summary(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    return dr.drift_summary(dr.numeric_drift(b, c), dr.categorical_drift(b, c))


def retrain_decision(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    summary = dr.drift_summary(dr.numeric_drift(b, c), dr.categorical_drift(b, c))
    return dr.retrain_decision(summary, dr.target_psi(b, c)).select(
        "should_retrain", "reason")


def drift_by_window(spark: SparkSession, base: str, baseline=BASE, current=CUR) -> DataFrame:
    b, c = windows(spark, base, baseline, current)
    return dr.drift_by_window(b, c)


def drift_check(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, baseline=BASE,
                out_dir: str | None = None) -> DataFrame:
    """The last hour before ``as_of`` against the baseline: one report row.

    Fails when the baseline window holds no rows.  The report and the drift of
    each feature are written to the new folder ``out_dir``, and so is a request to
    retrain the model if one is due.
    """
    a = ts_lit(as_of)
    time = F.col("timestamp")
    # All scorings of an event carry its time, so each period is cut out before the earliest scoring is chosen.
    scored = read_table(spark, base, "scored_events")
    b = checkpointed(first_scorings(dr.in_period(scored, *baseline)))
    if b.isEmpty():
        raise ValueError("drift baseline is missing: no scored rows in the baseline window")
    c = checkpointed(first_scorings(scored.where((time >= a - F.expr("INTERVAL 1 HOUR")) & (time < a))))
    folder = out_dir or job_dir(spark, "drift")
    nothing = F.lit(None).cast("double")
    dr.numeric_drift(b, c).select("feature", "ks_stat", nothing.alias("chi2"), "p_value", "drifted").unionByName(
        dr.categorical_drift(b, c).select("feature", nothing.alias("ks_stat"), "chi2", "p_value", "drifted")).write.parquet(
            f"{folder}/per_feature")
    tested = spark.read.parquet(f"{folder}/per_feature")
    summary = dr.drift_summary(tested.where("chi2 is null"), tested.where("chi2 is not null"))
    decision = dr.retrain_decision(summary, dr.target_psi(b, c))
    issues = dr.data_quality_profile(c).agg(
        F.coalesce(F.array_sort(F.collect_list("note")), F.array().cast("array<string>")).alias("data_quality_issues"))
    report = decision.withColumn("_k", F.lit(0)).join(issues.withColumn("_k", F.lit(0)), "_k").select(
        "drift_share", "drifted_features", "target_psi", "data_quality_issues", "should_retrain",
        F.col("reason").alias("retrain_reason"))
    report.write.parquet(f"{folder}/report")
    stored = spark.read.parquet(f"{folder}/report")
    stored.where("should_retrain").select(a.alias("requested_at"), "retrain_reason").write.parquet(f"{folder}/retraining_requests")
    return stored


def model_health_alerts(spark: SparkSession, base: str, start="2025-04-01T00:00:00Z", end="2025-05-01T00:00:00Z",
                        baseline=BASE) -> DataFrame:
    """When too many features had drifted, or too many transactions were flagged, for too long."""
    # Both drift tests read the baseline and the current rows several times.
    rows = checkpointed(scored_first(spark, base).select("timestamp", "features"))
    drift = health.drift_readings(dr.in_period(rows, *baseline), rows, start, end)
    return health.held_alerts(drift.unionByName(health.flag_rate_readings(flag_rate_ema(spark, base))), start, end)
