"""Jobs over the scoring archive: review lists, windows, shadow pairs, sampling and gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import earliest_row, md5_bucket, round_half_up
from riskloom.functions.ordered import running_ema
from riskloom.operators.feature_store import DEFAULT_AS_OF, ts_lit

ARCHIVED_THRESHOLD = 0.5


def highest_risk_events(scored_first: DataFrame, final: DataFrame, k: int = 100) -> DataFrame:
    """Per UTC day the k highest-scored events (ties by event id), with the eventual outcome.

    The rank filter lets Spark cut each day to k rows inside every task before
    the shuffle, so a busy day never moves more than k rows per task.
    """
    day = F.to_date("timestamp")
    w = Window.partitionBy("day").orderBy(F.col("fraud_score").desc(), F.col("event_id"))
    top = (scored_first.select(day.alias("day"), "event_id", "card_id", "fraud_score", "model_version")
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (top.join(final.select("event_id", "label"), "event_id", "left")
            .select("day", F.col("rank").cast("int"), "event_id", "card_id", "fraud_score", "model_version",
                    "label"))


def recent_window(scored: DataFrame, as_of=DEFAULT_AS_OF, hours: float = 1) -> DataFrame:
    """Rows with as_of - hours <= timestamp < as_of, unchanged (repeats kept)."""
    a = ts_lit(as_of)
    start = a - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600))
    return scored.where((F.col("timestamp") >= start) & (F.col("timestamp") < a))


def archive_rows(scored: DataFrame) -> DataFrame:
    """One row per event (earliest scoring, ties: faster) plus its UTC event date."""
    first = earliest_row(scored, ["event_id"], ["scored_at", "inference_latency_ms"])
    return first.withColumn("event_date", F.to_date("timestamp"))


def shadow_comparison(shadow: DataFrame, scored_first: DataFrame) -> DataFrame:
    """Each shadowed event's earliest shadow score beside its primary score, with the disagreement."""
    first_shadow = earliest_row(shadow, ["event_id"], ["timestamp", "shadow_score"])
    prim = scored_first.select("event_id", "model_version", "fraud_score", "is_fraud")
    j = first_shadow.join(prim, "event_id", "left")
    return j.select(
        "event_id", "model_version", "fraud_score", "is_fraud", "shadow_model_version", "shadow_score",
        "shadow_is_fraud", (F.col("shadow_score") - F.col("fraud_score")).alias("score_diff"),
        (F.col("shadow_is_fraud") != F.col("is_fraud")).alias("disagree"),
        F.timestamp_micros(F.round(F.col("timestamp") * 1_000_000).cast("long")).alias("shadow_at"))


def sample_traffic(events: DataFrame, rate: float = 0.25, salt: str = "shadow", key: str = "event_id") -> DataFrame:
    """Reproducible sample: events whose md5 bucket of salt || id is below ``rate``."""
    ids = events.select(key).distinct()
    return ids.select(key, md5_bucket(F.col(key), salt).alias("bucket")).where(F.col("bucket") < F.lit(rate))


def flag_rate_ema(scored: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Running flag rate per model version over scorings in (scored_at, event_id) order."""
    rows = scored.select("event_id", "scored_at", "model_version",
                         F.col("is_fraud").cast("double").alias("_flag"))
    out = running_ema(rows, ["model_version"], [F.col("scored_at"), F.col("event_id")], "_flag", alpha,
                      "flag_rate_ema")
    return out.select("event_id", "scored_at", "model_version", "flag_rate_ema")


def ensemble_score(scored: DataFrame, weight: float = 0.3) -> DataFrame:
    """(1 - w) * base + w * online, or the base score when the online score is missing."""
    online = F.col("online_model_score")
    mixed = F.when(online.isNull() | F.isnan(online), F.col("fraud_score")) \
        .otherwise((1 - weight) * F.col("fraud_score") + weight * online)
    return scored.select("event_id", "scored_at", "fraud_score", "online_model_score", mixed.alias("ensemble"))


def rethreshold_decisions(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Re-decide every archived scoring at ``threshold`` in the service's response form.

    Archived scores are rounded.  One that equals the threshold it was decided at
    may have been just below, and its archived flag tells.
    """
    at_archived = F.lit(threshold == ARCHIVED_THRESHOLD) & (F.col("fraud_score") == F.lit(threshold))
    flag = F.when(at_archived, F.col("is_fraud")).otherwise(F.col("fraud_score") >= F.lit(threshold))
    return scored.select(
        "event_id", "scored_at", round_half_up(F.col("fraud_score"), 6).alias("fraud_score"),
        flag.alias("is_fraud"), "model_version",
        round_half_up(F.col("inference_latency_ms"), 2).alias("inference_latency_ms"))


def score_parity(scored: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Per model version: repeated scorings of one event against its earliest scoring."""
    keys = ["model_version", "event_id"]
    first = scored.groupBy(*keys).agg(
        F.min_by("fraud_score", F.struct("scored_at", "inference_latency_ms")).alias("_first"),
        F.count(F.lit(1)).alias("_n"))
    repeated = first.where(F.col("_n") >= 2)
    pairs = scored.select(*keys, "fraud_score").join(repeated, keys).withColumn(
        "_d", F.abs(F.col("fraud_score") - F.col("_first")))
    per_version = pairs.groupBy("model_version").agg(
        F.count_distinct("event_id").alias("n_events"), F.max("_d").alias("max_abs_diff"),
        F.count_if(F.col("_d") > F.lit(tolerance)).alias("n_over"))
    versions = scored.select("model_version").distinct()
    out = versions.join(per_version, "model_version", "left")
    return out.select(
        "model_version", F.coalesce("n_events", F.lit(0)).cast("long").alias("n_events"),
        F.coalesce("max_abs_diff", F.lit(0.0)).alias("max_abs_diff"),
        F.coalesce("n_over", F.lit(0)).cast("long").alias("n_over"),
        (F.coalesce("n_over", F.lit(0)) == 0).alias("passed"))
