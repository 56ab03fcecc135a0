"""Merchants of stolen cards, feature skew, velocity repair and the threshold backtest, on rows made up for the tests."""

import datetime as dt

import pytest

from riskloom.functions.constants import FEATURE_NAMES, VELOCITY_FIELDS
from riskloom.operators import investigation as inv
from riskloom.operators import online as ol
from riskloom.operators.velocity import repaired, velocity_repairs


def at(hour, day=1):
    return dt.datetime(2025, 4, day, hour)


def test_compromised_merchants_counts_visits_before_the_first_fraud(spark):
    tx = spark.createDataFrame(
        [("1", "a", "shop", at(1)), ("2", "a", "shop", at(2)), ("3", "a", "web", at(3)), ("4", "a", "late", at(4)),
         ("5", "b", "shop", at(1)), ("6", "b", "late", at(9))],
        "event_id string, card_id string, merchant_id string, timestamp timestamp")
    final = spark.createDataFrame([("3", 1), ("4", 1), ("5", 0), ("unknown", 1)], "event_id string, label int")
    rows = {r.merchant_id: (r.cards, r.compromised_cards, r.rate, r.lift) for r in inv.compromised_merchants(tx, final).collect()}
    assert rows == {"shop": (2, 1, 0.5, 1.0), "late": (1, 0, 0.0, 0.0)}
    clean = inv.compromised_merchants(tx, final.where("label = 0")).collect()
    assert all(r.lift is None and r.rate == 0 for r in clean) and len(clean) == 3
    assert inv.compromised_merchants(tx.limit(0), final).count() == 0


def test_feature_skew_separates_missing_from_different(spark):
    good = [float(i) for i in range(21)]
    nan, short, off = [float("nan")] + good[1:], good[:20], good[:1] + [9.5] + good[2:]
    served = spark.createDataFrame([("1", good), ("2", nan), ("3", short), ("4", off), ("gone", good)],
                                   "event_id string, features array<float>")
    true = spark.createDataFrame([(str(i), *good) for i in range(1, 6)],
                                 "event_id string, " + ", ".join(f"{n} double" for n in FEATURE_NAMES))
    rows = {r.feature: r for r in inv.feature_skew(served, true).collect()}
    assert set(rows) == set(FEATURE_NAMES) and {r.n for r in rows.values()} == {4}
    assert (rows[FEATURE_NAMES[0]].n_missing, rows[FEATURE_NAMES[20]].n_missing) == (1, 1)
    second = rows[FEATURE_NAMES[1]]
    assert (second.n_diff, second.max_abs_diff, second.mean_abs_diff, second.skewed) == (1, 8.5, 8.5 / 4, True)
    assert not rows[FEATURE_NAMES[2]].skewed
    empty = inv.feature_skew(served.limit(0), true).collect()
    assert len(empty) == 21 and all(r.n == 0 and r.mean_abs_diff is None and not r.skewed for r in empty)


def test_velocity_repair_changes_only_what_differs_and_settles(spark):
    schema = "event_id string, timestamp timestamp, card_id string, " + ", ".join(
        f"{n} {'double' if n.startswith('amount') else 'long'}" for n in VELOCITY_FIELDS)

    def row(event, **changed):
        return (event, at(1), "c", *[changed.get(n, 1.0 if n.startswith("amount") else 1) for n in VELOCITY_FIELDS])

    stored = spark.createDataFrame([row("1"), row("2"), row("3", amount_sum_1h=1.0 + 1e-9)], schema)
    true = spark.createDataFrame([row("1"), row("2", tx_count_1h=2, amount_sum_1h=3.5), row("3")], schema)
    repairs = velocity_repairs(stored, true)
    [only] = repairs.collect()
    assert (only.event_id, only.changed, only.amount_sum_1h) == ("2", ["amount_sum_1h", "tx_count_1h"], 3.5)
    assert velocity_repairs(repaired(stored, repairs), true).count() == 0


def test_policy_backtest_matches_counting_by_hand(spark):
    feedback = spark.createDataFrame(
        [("1", 0.6, 0, 3, 0.7, 1, False, at(1)), ("2", 0.6, 0, 3, 0.5, 0, True, at(2)), ("3", 0.1, 9, 3, 0.3, 0, False, at(3)),
         ("4", 0.9, 0, 3, 0.5, None, True, at(3)), ("5", 0.2, 0, 3, 0.5, 1, False, at(3, day=2))],
        "event_id string, fraud_score double, merchant_category int, hour int, chosen_threshold double, actual_label int, "
        "predicted_fraud boolean, recorded_at timestamp")
    rows = {(r.day.day, r.policy): r for r in ol.policy_backtest(feedback).collect()}
    assert len(rows) == 6

    def counts(day, policy):
        r = rows[day, policy]
        return r.n, r.caught, r.missed, r.false_alarms, pytest.approx(r.reward)

    assert counts(1, "fixed") == (3, 1, 0, 1, 1 - 0.5 + 0.1)
    assert counts(1, "logged") == (3, 0, 1, 1, -2 - 0.5 + 0.1)
    assert counts(2, "fixed") == (1, 0, 1, 0, -2)
    assert counts(1, "tuned")[0] == 3
