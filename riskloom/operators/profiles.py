"""Entity profiles computed from transaction history before a cut-off.

Only transactions in ``[as_of - days, as_of)`` and labels reported before
``as_of`` are used, so a profile never sees the future of the rows it is
joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import mean_cents_2dp, to_cents
from riskloom.operators.feature_store import DEFAULT_AS_OF, ts_lit
from riskloom.operators.labels import labels_before

# Beta prior of the card risk score: prior mean 2% fraud, weight of 10 transactions.
RISK_PRIOR_MEAN = 0.02
RISK_PRIOR_WEIGHT = 10.0


def _window(tx: DataFrame, as_of, days: int) -> DataFrame:
    a = ts_lit(as_of)
    return tx.where((F.col("timestamp") >= a - F.make_dt_interval(F.lit(days))) & (F.col("timestamp") < a))


def _labelled(tx: DataFrame, labels: DataFrame, as_of) -> DataFrame:
    lab = labels_before(labels, as_of)
    return tx.join(lab, "event_id", "left").withColumn(
        "_fraud", F.coalesce((F.col("label") == 1).cast("int"), F.lit(0)))


def card_profiles(tx: DataFrame, labels: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per card: transaction count, mean spend, three most frequent countries and a smoothed fraud rate."""
    recent = _labelled(_window(tx, as_of, days).select("event_id", "card_id", "amount", "country_code"),
                       labels, as_of)
    by_country = (recent.groupBy("card_id", "country_code")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(to_cents("amount")).alias("cents"),
                       F.sum("_fraud").alias("fraud")))
    # Countries per card are few; rank them with a sort inside each card's small array.
    per_card = by_country.groupBy("card_id").agg(
        F.sum("n").alias("transaction_count"),
        F.sum("cents").alias("cents"),
        F.sum("fraud").alias("fraud"),
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg_n"), F.col("country_code").alias("code"))))
        .alias("_ranked"))
    return per_card.select(
        "card_id",
        F.col("transaction_count").cast("long").alias("transaction_count"),
        mean_cents_2dp(F.col("cents"), F.col("transaction_count")).alias("avg_spend_30d"),
        F.array_join(F.transform(F.slice("_ranked", 1, 3), lambda s: s["code"]), ",").alias("typical_countries"),
        ((F.col("fraud") + F.lit(RISK_PRIOR_MEAN * RISK_PRIOR_WEIGHT))
         / (F.col("transaction_count") + F.lit(RISK_PRIOR_WEIGHT))).alias("risk_score"))


def merchant_profiles(tx: DataFrame, labels: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per merchant: labelled fraud rate, mean amount and transaction count over the window."""
    recent = _labelled(_window(tx, as_of, days).select("event_id", "merchant_id", "amount"), labels, as_of)
    agg = recent.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_cents("amount")).alias("cents"), F.sum("_fraud").alias("fraud"))
    return agg.select(
        "merchant_id",
        (F.col("fraud") / F.col("n")).alias("fraud_rate_30d"),
        mean_cents_2dp(F.col("cents"), F.col("n")).alias("avg_amount"),
        F.col("n").cast("long").alias("transaction_count_30d"))
