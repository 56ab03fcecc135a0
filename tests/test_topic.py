"""Validation, parsing and keyed serialization of topic records."""

import datetime as dt
import json

from riskloom.sources import topic

GOOD = {"event_id": "e1", "timestamp": "2025-04-01T10:00:00Z", "card_id": "c1", "merchant_id": "m1",
        "merchant_category": "retail", "amount": 12.345, "country_code": "US", "pos_type": "chip", "mcc": 5411}


def records(spark, values):
    rows = [(None, v, 0, i, dt.datetime(2025, 4, 1, 10, 0, i % 60)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_key string, msg_value string, topic_partition int, msg_offset bigint, "
                                       "broker_ts timestamp")


def with_(**kw):
    d = dict(GOOD)
    for k, v in kw.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


def test_error_codes(spark):
    # Payloads below are made up for the test, including the malformed ones.
    values = [
        with_(), "not json", '{"event_id": "x"', "[1, 2]",
        with_(amount=0), with_(amount=0.004), with_(amount="7.5"), with_(amount=True), with_(amount=-1),
        with_(merchant_category="Retail"), with_(merchant_category=" retail"), with_(merchant_category=...),
        with_(mcc="5411"), with_(mcc="54a"), with_(mcc=5411.5), with_(currency=None), with_(currency=3),
        with_(event_id=7), with_(country_code=None), with_(timestamp="yesterday"), with_(card_id=12),
        with_(timestamp="2025-04-01T10:00:00+02:00"), with_(timestamp="2025-04-01T10:00:00"),
    ]
    out = {r.msg_offset: r.errors for r in topic.validate_transactions(records(spark, values)).collect()}
    assert out[0] == []
    assert out[1] == ["not_json"] and out[2] == ["not_json"] and out[3] == ["not_json"]
    assert out[4] == ["bad_amount"]
    assert out[5] == []
    assert out[6] == []
    assert out[7] == ["bad_amount"] and out[8] == ["bad_amount"]
    assert out[9] == ["bad_merchant_category"] and out[10] == ["bad_merchant_category"]
    assert out[11] == ["missing_merchant_category"]
    assert out[12] == [] and out[13] == ["bad_mcc"] and out[14] == ["bad_mcc"]
    assert out[15] == ["bad_currency"] and out[16] == ["bad_currency"]
    assert out[17] == ["bad_event_id"]
    assert out[18] == ["missing_country_code"]
    assert out[19] == ["bad_timestamp"] and out[20] == ["bad_card_id"]
    assert out[21] == [] and out[22] == []


def test_parse_rounding_defaults_and_first_delivery(spark):
    no_id = dict(GOOD)
    no_id.pop("event_id")
    no_id_text = json.dumps(no_id)
    values = [with_(amount=2.675, currency=...), with_(amount=0.004, event_id="e2"),
              with_(amount=9.99, event_id="e1"), no_id_text, no_id_text,
              with_(event_id="e3", timestamp="2025-04-01T10:00:00+02:00")]
    tx = {r.event_id: r for r in topic.parse_transactions(records(spark, values)).collect()}
    assert tx["e1"].amount == 2.68 and tx["e1"].currency == "USD" and tx["e1"].msg_offset == 0
    assert tx["e2"].amount == 0.0
    import hashlib
    h = hashlib.md5(no_id_text.encode()).hexdigest()
    assert h in tx and tx[h].msg_offset == 3
    assert tx["e3"].timestamp == dt.datetime(2025, 4, 1, 8, 0)
    assert tx["e1"].mcc == 5411


def test_keyed_records_round_trip(spark):
    # A made-up merchant id with non-ASCII and control characters.
    values = [with_(merchant_id="café\u0001\n中")]
    tx = topic.parse_transactions(records(spark, values))
    rec = topic.keyed_records(tx).collect()[0]
    obj = json.loads(rec.record_value)
    assert rec.record_key == "c1"
    assert set(obj) == set(topic.TRANSACTION_COLUMNS)
    assert obj["merchant_id"] == "café\u0001\n中" and obj["amount"] == 12.35 and obj["mcc"] == 5411
    assert obj["timestamp"].endswith("Z")
