"""A fixed-coefficient risk score, usable without a trained model.

The score is a logistic function of the signals that mark card fraud bursts:
spend far above the card's usual amount, many transactions or countries in the
last hour, online or night-time use, and risky cards and merchants.  It is a
plain column expression, so it runs inside whole-stage code generation and can
be restated in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coefficients of the fixed risk score: (feature expression name, weight).
RULE_WEIGHTS = (
    ("log_amount_vs_avg", 1.2),
    ("tx_count_1h", 0.35),
    ("distinct_countries_1h", 0.8),
    ("online", 0.9),
    ("night", 0.6),
    ("card_risk_score", 2.0),
    ("merchant_fraud_rate_30d", 6.0),
)
RULE_INTERCEPT = -6.0


def rule_score(features: DataFrame) -> Column:
    """Probability-like risk score in (0, 1) from the 21 model features."""
    terms = {
        "log_amount_vs_avg": F.log1p(F.greatest(F.col("amount_vs_avg_ratio"), F.lit(0.0))),
        "tx_count_1h": F.col("tx_count_1h"),
        "distinct_countries_1h": F.col("distinct_countries_1h"),
        "online": (F.col("pos_type_encoded") == 3).cast("double"),
        "night": ((F.col("hour_of_day") < 6) | (F.col("hour_of_day") >= 23)).cast("double"),
        "card_risk_score": F.col("card_risk_score"),
        "merchant_fraud_rate_30d": F.col("merchant_fraud_rate_30d"),
    }
    margin = F.lit(RULE_INTERCEPT)
    for name, w in RULE_WEIGHTS:
        margin = margin + F.lit(w) * terms[name]
    return 1 / (1 + F.exp(-margin))


def riskiest(features: DataFrame, k: int = 100) -> DataFrame:
    """The k highest rule scores (ties by event id); each task keeps only its own top k."""
    scored = features.select("event_id", "timestamp", "card_id", "amount", "tx_count_1h",
                             "distinct_countries_1h", rule_score(features).alias("risk_score"))
    return scored.orderBy(F.col("risk_score").desc(), F.col("event_id")).limit(k)
