"""Jobs over the scoring service's request log: decoding, features and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import requests as rq
from riskloom.operators import telemetry as tm
from riskloom.session import job_dir
from riskloom.sources.tables import add_missing, read_table


def request_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_requests")


def decoded_requests(spark: SparkSession, base: str) -> DataFrame:
    return rq.decode_requests(request_log(spark, base))


def decode_score_requests(spark: SparkSession, base: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed requests; rejected bodies go to a quarantine table, with the reason."""
    decoded = decoded_requests(spark, base)
    quarantine(decoded, request_log(spark, base), quarantine_path)
    return decoded.drop("reason")


def quarantine(decoded: DataFrame, log: DataFrame, path: str | None) -> None:
    """Add the rejected requests to the table at ``path``, or to a new one."""
    bad = decoded.where("not valid").select("request_id", "reason").join(log.select("request_id", "body"), "request_id")
    add_missing(bad, path or job_dir(decoded.sparkSession, "rejected-requests"), ["request_id"])


def resolve_velocity(spark: SparkSession, base: str) -> DataFrame:
    return rq.resolve_velocity(decoded_requests(spark, base).where("valid"))


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return rq.calendar_features(decoded_requests(spark, base).where("valid"))


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    return rq.encode_categories(decoded_requests(spark, base).where("valid"))


def spend_ratios(spark: SparkSession, base: str) -> DataFrame:
    return rq.spend_ratios(decoded_requests(spark, base).where("valid"))


def request_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return rq.request_feature_vectors(decoded_requests(spark, base))


def latency_summary(spark: SparkSession, base: str, last_n: int | None = None) -> DataFrame:
    return tm.latency_summary(request_log(spark, base), last_n)


def approx_latency_summary(spark: SparkSession, base: str) -> DataFrame:
    return tm.approx_latency_summary(request_log(spark, base))


def latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    return tm.latency_histogram(request_log(spark, base))


def latency_cdf(spark: SparkSession, base: str) -> DataFrame:
    return tm.latency_cdf(request_log(spark, base))


def sla_report(spark: SparkSession, base: str, sla_ms: float = 50, slow_ms: float | None = None) -> DataFrame:
    return tm.sla_report(request_log(spark, base), sla_ms, slow_ms)


def load_test_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-config load summary; the histogram, CDF and stage summary go to the new folder ``out_dir``."""
    log, folder = request_log(spark, base), out_dir or job_dir(spark, "load-test")
    for name, table in (("latency_histogram", tm.latency_histogram), ("latency_cdf", tm.latency_cdf),
                        ("latency_summary", tm.latency_summary)):
        table(log).write.parquet(f"{folder}/{name}")
    return tm.load_test_report(log)


def traffic_counters(spark: SparkSession, base: str) -> DataFrame:
    return tm.traffic_counters(request_log(spark, base))


def rolling_p95(spark: SparkSession, base: str) -> DataFrame:
    return tm.rolling_p95(request_log(spark, base))


def rolling_error_rate(spark: SparkSession, base: str) -> DataFrame:
    return tm.rolling_error_rate(request_log(spark, base))


def sustained_alerts(spark: SparkSession, base: str) -> DataFrame:
    log = request_log(spark, base)
    return tm.sustained_alerts(tm.rolling_p95(log), tm.rolling_error_rate(log))
