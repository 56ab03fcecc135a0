"""Jobs over the raw transaction topic and the features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import feature_store as fs
from riskloom.operators import investigation
from riskloom.operators import labels as lb
from riskloom.operators import profiles as pr
from riskloom.operators import velocity as vel
from riskloom.session import job_dir
from riskloom.sources import topic
from riskloom.sources.tables import add_missing, read_table


def transactions(spark: SparkSession, base: str) -> DataFrame:
    return topic.load_transactions(spark, base)


def validate_transactions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every topic record with the rules it breaks.

    The records themselves are added to the table at ``out_dir`` (a new one if not
    given): transactions under ``outcome=valid``, payloads under ``outcome=rejected``.
    """
    checked = topic.checked_records(topic.read_topic(spark, base))
    return topic.verdicts(add_missing(checked, out_dir or job_dir(spark, "validated"), ["topic_partition", "msg_offset"],
                                      ("outcome",)))


def parse_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed, de-duplicated transactions."""
    return topic.load_transactions(spark, base)


def keyed_records(spark: SparkSession, base: str) -> DataFrame:
    return topic.keyed_records(transactions(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return topic.late_arrival_report(transactions(spark, base))


def redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    return topic.redelivery_report(topic.read_topic(spark, base))


def velocity_counts(spark: SparkSession, base: str) -> DataFrame:
    return vel.velocity_counts(transactions(spark, base))


def velocity_amounts(spark: SparkSession, base: str) -> DataFrame:
    return vel.velocity_amounts(transactions(spark, base))


def velocity_distinct(spark: SparkSession, base: str) -> DataFrame:
    return vel.velocity_distinct(transactions(spark, base))


def velocity_features(spark: SparkSession, base: str) -> DataFrame:
    return vel.velocity_features(transactions(spark, base))


def card_profiles(spark: SparkSession, base: str, as_of=fs.DEFAULT_AS_OF) -> DataFrame:
    return pr.card_profiles(transactions(spark, base), read_table(spark, base, "fraud_labels"), as_of)


def merchant_profiles(spark: SparkSession, base: str, as_of=fs.DEFAULT_AS_OF) -> DataFrame:
    return pr.merchant_profiles(transactions(spark, base), read_table(spark, base, "fraud_labels"), as_of)


def latest_card_features(spark: SparkSession, base: str, as_of=fs.DEFAULT_AS_OF) -> DataFrame:
    return fs.latest_card_features(read_table(spark, base, "card_stats"), as_of)


def latest_merchant_features(spark: SparkSession, base: str, as_of=fs.DEFAULT_AS_OF) -> DataFrame:
    return fs.latest_merchant_features(read_table(spark, base, "merchant_stats"), as_of)


def enrich_card(spark: SparkSession, base: str, as_of=fs.DEFAULT_AS_OF) -> DataFrame:
    tx = transactions(spark, base).select("event_id", "card_id")
    return fs.enrich_card(tx, latest_card_features(spark, base, as_of))


def enrich_merchant(spark: SparkSession, base: str, as_of=fs.DEFAULT_AS_OF) -> DataFrame:
    tx = transactions(spark, base).select("event_id", "merchant_id")
    return fs.enrich_merchant(tx, latest_merchant_features(spark, base, as_of))


def point_in_time_features(spark: SparkSession, base: str) -> DataFrame:
    return fs.point_in_time_features(transactions(spark, base), read_table(spark, base, "card_stats"),
                                     read_table(spark, base, "merchant_stats"))


def final_labels(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return lb.final_labels(read_table(spark, base, "fraud_labels"), as_of)


def label_delay_stats(spark: SparkSession, base: str) -> DataFrame:
    return lb.label_delay_stats(transactions(spark, base), read_table(spark, base, "fraud_labels"))


def materialize_online_features(spark: SparkSession, base: str, start="2025-04-16T00:00:00Z",
                                end="2025-05-01T00:00:00Z", snapshot_root: str | None = None) -> DataFrame:
    """Fold card and merchant view rows of (start, end] into the online snapshots; returns the cards'.

    Both are kept under ``snapshot_root`` (a new folder if not given), where the next
    run goes on from this one's version.
    """
    root = snapshot_root or job_dir(spark, "snapshots")
    fs.fold_into_snapshots(read_table(spark, base, "merchant_stats"), root, "merchant_stats", "merchant_id", fs.MERCHANT_VALUES, start, end)
    return fs.fold_into_snapshots(read_table(spark, base, "card_stats"), root, "card_stats", "card_id", fs.CARD_VALUES, start, end)


def compromised_merchants(spark: SparkSession, base: str) -> DataFrame:
    """Merchants where many cards had shopped before their first fraud: likely places of theft."""
    return investigation.compromised_merchants(transactions(spark, base),
                                               lb.final_labels(read_table(spark, base, "fraud_labels")))
