"""Fixed vocabularies and constants the scoring model and service depend on."""

from __future__ import annotations

# Merchant categories in model-code order: the code of a category is its index (0..8).
MERCHANT_CATEGORIES = (
    "retail", "food", "travel", "entertainment", "online", "atm", "utility", "healthcare", "other",
)
UNKNOWN_CATEGORY_CODE = 8

# Point-of-sale types in model-code order (0..3); unknown types get code 0.
POS_TYPES = ("chip", "swipe", "contactless", "online")
UNKNOWN_POS_CODE = 0

# The ten velocity fields, in record order.
VELOCITY_FIELDS = (
    "tx_count_1m", "tx_count_5m", "tx_count_1h", "tx_count_24h",
    "amount_sum_1h", "amount_avg_1h", "amount_max_1h", "amount_sum_24h",
    "distinct_merchants_1h", "distinct_countries_1h",
)

# The 21 model inputs, in the fixed order of the feature vector.
FEATURE_NAMES = (
    "amount", "hour_of_day", "day_of_week", "merchant_category_encoded", "pos_type_encoded",
    "tx_count_1m", "tx_count_5m", "tx_count_1h", "tx_count_24h",
    "amount_sum_1h", "amount_avg_1h", "amount_max_1h", "amount_sum_24h",
    "distinct_merchants_1h", "distinct_countries_1h",
    "card_risk_score", "merchant_fraud_rate_30d", "merchant_avg_amount", "card_avg_spend_30d",
    "amount_vs_avg_ratio", "amount_vs_merchant_ratio",
)

# Features treated as categories by drift checks; the other 18 are numeric.
CATEGORICAL_FEATURES = ("merchant_category_encoded", "pos_type_encoded", "day_of_week")
NUMERIC_FEATURES = tuple(f for f in FEATURE_NAMES if f not in CATEGORICAL_FEATURES)

# Features whose joint drift calls for retraining.
CRITICAL_FEATURES = ("amount", "tx_count_1h", "card_risk_score")

# Latency histogram bucket upper bounds in milliseconds (a final +infinity bucket follows).
LATENCY_BOUNDS_MS = (1, 2, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 75, 100, 150, 200, 500, 1000)

# Decision-threshold arms of the bandit: 0.30, 0.35, ..., 0.70.
THRESHOLD_ARMS = (0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70)

# Bandit rewards per outcome of a decision.
REWARD_TRUE_POSITIVE = 1.0
REWARD_TRUE_NEGATIVE = 0.1
REWARD_FALSE_POSITIVE = -0.5
REWARD_FALSE_NEGATIVE = -2.0

# Velocity frame widths in milliseconds.
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Positive-class weight used by boosted-tree training.
SCALE_POS_WEIGHT = 49.0
