"""Jobs over the small tables with nulls, repeated rows and repeated keys: one row per key."""

import os

import pytest

from riskloom.plans import decisions, learning, monitoring, service, transactions

KEYED = [
    (transactions.parse_transactions, ["event_id"]),
    (transactions.validate_transactions, ["topic_partition", "msg_offset"]),
    (transactions.velocity_features, ["event_id"]),
    (transactions.latest_card_features, ["card_id"]),
    (transactions.latest_merchant_features, ["merchant_id"]),
    (transactions.enrich_card, ["event_id"]),
    (transactions.point_in_time_features, ["event_id"]),
    (transactions.final_labels, ["event_id"]),
    (decisions.attach_labels, ["event_id"]),
    (decisions.roc_curve, ["model_version", "idx"]),
    (monitoring.numeric_drift, ["feature"]),
    (service.decode_score_requests, ["request_id"]),
    (service.latency_summary, ["config", "stage"]),
    (learning.bandit_fit, ["arm"]),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_one_row_per_key(spark, odd, job, key):
    df = job(spark, odd)
    total = df.count()
    assert total == df.select(*key).distinct().count()
