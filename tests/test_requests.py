"""Request decoding and feature building: the service's known answers."""

import json

from riskloom.operators import requests as rq


def decode(spark, bodies):
    df = spark.createDataFrame([(f"r{i}", b) for i, b in enumerate(bodies)], "request_id string, body string")
    return {r.request_id: r for r in rq.decode_requests(df).collect()}


def test_defaults_partial_velocity_and_bad_types(spark):
    bodies = [json.dumps({"velocity": {"tx_count_1m": 2, "amount_sum_1h": 120.0}}),
              "not json", json.dumps({"amount": "12"}), json.dumps({"mcc": 5.5}), json.dumps({"velocity": 3}),
              json.dumps({"card_id": 5}), json.dumps({"amount": 12, "mcc": 7}), ""]
    d = decode(spark, bodies)
    r = d["r0"]
    assert r.valid and r.nested_tx_count_1m == 2.0 and r.nested_amount_sum_1h == 120.0 and r.nested_tx_count_5m == 0
    assert r.merchant_category == "other" and r.currency == "USD" and r.country_code == "US" and r.pos_type == "chip"
    assert r.event_id == "" and r.amount == 0.0 and r.timestamp is None and r.flat_tx_count_1h == 0.0
    for k in ("r1", "r2", "r3", "r4", "r5", "r7"):
        assert d[k].valid is False and d[k].amount is None
    assert d["r6"].valid and d["r6"].amount == 12.0 and d["r6"].mcc == 7


def test_calendar_priority(spark):
    bodies = [json.dumps({"hour_of_day": 14, "day_of_week": 2, "timestamp_unix_ms": 1714554000000}),
              json.dumps({"timestamp_unix_ms": 1714554000000}),
              json.dumps({"timestamp": "2024-05-01T09:00:00+02:00"}),
              json.dumps({"hour_of_day": 14}), json.dumps({"timestamp": "garbage"})]
    df = rq.decode_requests(spark.createDataFrame([(f"r{i}", b) for i, b in enumerate(bodies)],
                                                  "request_id string, body string"))
    got = {r.request_id: (r.hour_of_day, r.day_of_week) for r in rq.calendar_features(df).collect()}
    assert got["r0"] == (14, 2) and got["r1"] == (9, 2) and got["r2"] == (9, 2)
    assert got["r3"] == (0, 3) and got["r4"] == (0, 3)


def test_feature_vector_known_answer(spark):
    body = {"amount": 120, "card_avg_spend_30d": 80, "merchant_avg_amount": 60, "card_risk_score": 0.4,
            "velocity": {"tx_count_1m": 3, "tx_count_1h": 0}, "velocity_tx_count_1h": 7,
            "merchant_category": "ONLINE", "pos_type": "online"}
    zero = {"amount": 50, "card_avg_spend_30d": 0}
    df = rq.decode_requests(spark.createDataFrame([("a", json.dumps(body)), ("b", json.dumps(zero))],
                                                  "request_id string, body string"))
    v = {r.request_id: r for r in rq.request_feature_vectors(df).collect()}
    a = v["a"]
    assert (a.amount, a.tx_count_1m, a.card_risk_score, a.amount_vs_avg_ratio, a.amount_vs_merchant_ratio) == \
        (120.0, 3.0, 0.4, 1.5, 2.0)
    assert a.tx_count_1h == 7.0 and a.merchant_category_encoded == 8.0 and a.pos_type_encoded == 3.0
    assert v["b"].amount_vs_avg_ratio == 50.0


def test_numbers_out_of_range_and_text_after_the_object_are_rejected(spark):
    d = decode(spark, ['{"hour_of_day": 3000000000}', '{"amount": 3} garbage', '{"amount": 3} {"amount": 4}', ' {"amount": 3} ',
                       '{"amount": 3}]', '[{"amount": 3}]', '{"timestamp_unix_ms": 1e30}'])
    assert [d[f"r{i}"].valid for i in range(7)] == [False, False, False, True, False, False, False]
    assert d["r1"].reason == "not_a_json_object"
