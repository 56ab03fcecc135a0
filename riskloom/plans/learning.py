"""Online-learning and threshold-bandit jobs over the feedback tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import online as ol
from riskloom.plans.decisions import scored_first
from riskloom.session import job_dir
from riskloom.sources.tables import read_table


def feedback_buffer(spark: SparkSession, base: str) -> DataFrame:
    return ol.feedback_buffer(read_table(spark, base, "feedback_examples"))


def feedback_skipped(spark: SparkSession, base: str) -> DataFrame:
    return ol.skipped_examples(read_table(spark, base, "feedback_examples"))


def standardize_feedback(spark: SparkSession, base: str) -> DataFrame:
    return ol.standardize(feedback_buffer(spark, base))


def online_batch_stats(spark: SparkSession, base: str) -> DataFrame:
    return ol.batch_stats(feedback_buffer(spark, base))


def online_update(spark: SparkSession, base: str) -> DataFrame:
    """Model state after each batch: update count, batch loss before the step and weight norm."""
    return ol.learned_batches(standardize_feedback(spark, base)).select(
        "batch_id", "update_count", "loss", "weight_norm",
        F.timestamp_micros(F.round(F.col("batch_time") * 1e6).cast("long")).alias("batch_time"))


def online_score(spark: SparkSession, base: str, now: float | None = None) -> DataFrame:
    """Emitted examples scored by the model fitted on the buffer (0.5 if untrained or expired)."""
    z = standardize_feedback(spark, base)
    last = ol.learned_batches(z).orderBy(F.desc("batch_id")).first()
    if last is None:
        return ol.online_score(z, None, 0.0, None, now)
    *weights, intercept = last["after"]
    return ol.online_score(z, weights, intercept, last["batch_time"], now if now is not None else last["batch_time"])


def learn_from_outcomes(spark: SparkSession, base: str, state_path: str | None = None) -> DataFrame:
    """Scores of an online model that learns each outcome once it is first reported, beside the base model's.

    The model is kept at ``state_path`` (a new folder if not given), where the next run goes on.
    """
    reports = read_table(spark, base, "fraud_labels").groupBy("event_id").agg(
        F.min_by("label", F.struct("reported_at", -F.col("label"))).alias("label"), F.min("reported_at").alias("reported_at"))
    seconds = F.unix_micros("reported_at") / 1e6
    examples = scored_first(spark, base).join(reports, "event_id").select(
        "event_id", seconds.alias("seconds"), "label", "features", F.col("fraud_score").alias("base_score"))
    return ol.learn_from_examples(examples, state_path or job_dir(spark, "online-model"))


def online_learning_updates(spark: SparkSession, base: str) -> DataFrame:
    """Run the learner end to end: per batch its stats joined with the update trace."""
    stats = online_batch_stats(spark, base)
    return stats.join(online_update(spark, base).select("batch_id", "loss", "weight_norm"), "batch_id", "left")


def bandit_context(spark: SparkSession, base: str) -> DataFrame:
    return ol.bandit_context(read_table(spark, base, "threshold_feedback"))


def bandit_feedback_context(spark: SparkSession, base: str) -> DataFrame:
    return bandit_context(spark, base).drop("day")


def bandit_fit(spark: SparkSession, base: str) -> DataFrame:
    return ol.bandit_fit(bandit_context(spark, base))


def bandit_select(spark: SparkSession, base: str, alpha: float = 1.5) -> DataFrame:
    ctx = bandit_context(spark, base)
    return ol.bandit_select(ctx, ol.bandit_fit(ctx), alpha)


def bandit_threshold_tuning(spark: SparkSession, base: str, alpha: float = 1.5,
                            state_path: str | None = None) -> DataFrame:
    """Replay the days after the last one whose state is kept at ``state_path``; all of them in a new folder."""
    return ol.bandit_replay(bandit_context(spark, base), alpha, state_path or job_dir(spark, "bandit"))


def threshold_policy_backtest(spark: SparkSession, base: str, alpha: float = 1.5) -> DataFrame:
    """Whether tuned thresholds would have earned more than those then used and than 0.5, per day."""
    return ol.policy_backtest(read_table(spark, base, "threshold_feedback"), alpha)
