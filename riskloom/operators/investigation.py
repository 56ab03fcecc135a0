"""Tracing fraud and serving faults back to their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.constants import FEATURE_NAMES
from riskloom.session import checkpointed


def compromised_merchants(tx: DataFrame, final: DataFrame) -> DataFrame:
    """Per merchant, how many of its visiting cards were defrauded later, against the overall share.

    A card is compromised from its first transaction labelled as fraud on; only
    its earlier visits count.  Rows are first reduced to one per card and
    merchant, so neither a busy card nor a busy merchant is gathered in one task.
    """
    fraud = final.where("label = 1").select("event_id", F.lit(True).alias("_fraud"))
    pairs = checkpointed(
        tx.select("event_id", "card_id", "merchant_id", "timestamp").join(fraud, "event_id", "left")
        .groupBy("card_id", "merchant_id")
        .agg(F.min("timestamp").alias("first_visit"), F.min(F.when(F.col("_fraud"), F.col("timestamp"))).alias("fraud_at")))
    first_fraud = pairs.groupBy("card_id").agg(F.min("fraud_at").alias("first_fraud")).where("first_fraud IS NOT NULL")
    visits = (pairs.select("card_id", "merchant_id", "first_visit").join(first_fraud, "card_id", "left")
              .where(F.col("first_fraud").isNull() | (F.col("first_visit") < F.col("first_fraud"))))
    cards = visits.groupBy("card_id").agg(F.max("first_fraud").alias("first_fraud"))
    overall = cards.agg((F.count("first_fraud") / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("_overall"), F.lit(0).alias("_k"))
    merchants = visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"),
                                                  F.count("first_fraud").alias("compromised_cards"))
    rate = F.col("compromised_cards") / F.col("cards")
    return (merchants.withColumn("_k", F.lit(0)).join(F.broadcast(overall), "_k")  # one row
            .select("merchant_id", "cards", "compromised_cards", rate.alias("rate"),
                    F.try_divide(rate, F.col("_overall")).alias("lift")))


def feature_skew(served: DataFrame, recomputed: DataFrame, tolerance: float = 1e-4, limit: float = 0.01) -> DataFrame:
    """Per model feature, how the served values differ from those recomputed from history.

    ``served`` has one row per event with its ``features``; ``recomputed`` has the
    features as columns.  A feature is skewed when more than ``limit`` of its
    values are missing or further off than ``tolerance``.
    """
    truth = recomputed.select("event_id", F.array(*[F.col(n).cast("float") for n in FEATURE_NAMES]).alias("_true"))
    both = served.select("event_id", "features").join(truth, "event_id")
    values = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.try_element_at("features", F.lit(i)).cast("double").alias("was"),
                 F.col("_true")[i - 1].cast("double").alias("is"))
        for i, n in enumerate(FEATURE_NAMES, 1)]))
    missing = F.col("v.was").isNull() | F.isnan("v.was")
    off = F.when(~missing, F.abs(F.col("v.was") - F.col("v.is")))
    found = (both.select(values.alias("v")).select("v.feature", missing.alias("missing"), off.alias("off")).groupBy("feature")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("n_missing"),
                  F.count_if(F.col("off") > tolerance).alias("n_diff"),
                  F.avg("off").alias("mean_abs_diff"), F.max("off").alias("max_abs_diff")))
    names = served.sparkSession.createDataFrame([(n,) for n in FEATURE_NAMES], "feature string")
    return (names.join(found, "feature", "left").fillna(0, ["n", "n_missing", "n_diff"])
            .withColumn("skewed", F.col("n_missing") + F.col("n_diff") > limit * F.col("n")))
