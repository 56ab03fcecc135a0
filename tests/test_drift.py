"""Drift statistics against direct definitions, and the retraining rules."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from riskloom.functions.constants import FEATURE_NAMES, NUMERIC_FEATURES
from riskloom.operators import drift as dr


def scored(spark, rnd, n, shift=0.0):
    rows = []
    for i in range(n):
        f = [round(rnd.gauss(50 + shift, 10), 1) if k == 0 else float(rnd.randint(0, 8)) for k in range(21)]
        if i % 17 == 0:
            f[15] = float("nan")
        rows.append((f"e{i}", dt.datetime(2025, 4, 2), f, rnd.random(), rnd.random() < 0.1))
    return spark.createDataFrame(rows, "event_id string, timestamp timestamp, features array<float>, "
                                       "fraud_score double, is_fraud boolean")


def ks(a, b):
    vals = sorted(set(a) | set(b))
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in vals)


def test_ks_matches_definition_and_detects_shift(spark):
    rnd = random.Random(1)
    base, cur = scored(spark, rnd, 400), scored(spark, rnd, 300, shift=8)
    got = {r.feature: r for r in dr.numeric_drift(base, cur).collect()}
    a = [r.features[0] for r in base.collect()]
    b = [r.features[0] for r in cur.collect()]
    assert abs(got["amount"].ks_stat - ks(a, b)) < 1e-12
    assert got["amount"].drifted is True
    assert len(got) == len(NUMERIC_FEATURES)
    assert got["card_risk_score"].n_base < 400  # NaN values left out


def test_identical_windows_do_not_drift(spark):
    rnd = random.Random(2)
    base = scored(spark, rnd, 300)
    num = dr.numeric_drift(base, base).collect()
    assert all(r.ks_stat == 0 and r.p_value == 1.0 and r.drifted is False for r in num)
    cat = dr.categorical_drift(base, base).collect()
    assert all(r.chi2 < 1e-9 and abs(r.p_value - 1.0) < 1e-9 and r.js_distance < 1e-6 for r in cat)
    psi = {r.column: r.psi for r in dr.target_psi(base, base).collect()}
    assert abs(psi["is_fraud"]) < 1e-12 and abs(psi["fraud_score"]) < 1e-12


def test_chi_square_tail():
    # Upper tail of chi-square: 2 degrees of freedom has the closed form exp(-x/2).
    assert abs(dr._chi2_sf(3.0, 2) - math.exp(-1.5)) < 1e-12
    assert abs(dr._chi2_sf(7.814727903251178, 3) - 0.05) < 1e-9


def test_retrain_rules(spark):
    summ = spark.createDataFrame([(21, 6, 0.30, ["amount", "hour_of_day"])],
                                 "n_features int, n_drifted int, drift_share double, drifted_features array<string>")
    psi = spark.createDataFrame([("fraud_score", 0.25)], "column string, psi double")
    r = dr.retrain_decision(summ, psi).collect()[0]
    assert (r.should_retrain, r.reason) == (False, "ok")
    summ2 = summ.withColumn("drifted_features", F.array(F.lit("tx_count_1h"), F.lit("amount")))
    r2 = dr.retrain_decision(summ2, psi).collect()[0]
    assert r2.reason == "critical_features_drifted:amount,tx_count_1h"
    r3 = dr.retrain_decision(summ.withColumn("drift_share", F.lit(0.5)), psi).collect()[0]
    assert r3.reason == "feature_drift:0.500>0.3"


def test_quality_profile_note(spark):
    rnd = random.Random(3)
    cur = scored(spark, rnd, 170)
    rows = {r.column: r for r in dr.data_quality_profile(cur).collect()}
    assert len(rows) == len(FEATURE_NAMES) + 1
    assert rows["card_risk_score"].issue is True
    assert rows["card_risk_score"].note == "card_risk_score: 5.9% missing"
    assert rows["amount"].note is None


def test_an_empty_window_gives_no_statistics(spark, sf001):
    from riskloom.operators import drift
    rows = spark.read.parquet(f"{sf001}/scored_events.parquet")
    for job in (drift.numeric_drift, drift.categorical_drift):
        assert all(r["drifted"] is None for r in job(rows, rows.where("false")).collect())
    assert all(r["psi"] is None for r in drift.target_psi(rows, rows.where("false")).collect())


def test_each_window_has_each_feature_once(spark, sf001):
    from riskloom.plans import monitoring
    out = monitoring.drift_by_window(spark, sf001)
    assert out.count() == out.select("window_start", "feature").distinct().count() > 0


def test_drift_of_sliding_windows_against_the_definition(spark):
    rnd = random.Random(4)
    day = dt.datetime(2025, 4, 20)
    base = scored(spark, rnd, 200)
    times = [(f"e{i}", day + dt.timedelta(minutes=rnd.randint(0, 150))) for i in range(120)]
    cur = scored(spark, rnd, 120, shift=5).drop("timestamp").join(spark.createDataFrame(times, "event_id string, timestamp timestamp"), "event_id")
    amounts = [r.features[0] for r in base.collect()]
    rows = [(r.timestamp, r.features[0]) for r in cur.collect()]
    for width, step in ((60, 15), (50, 20)):
        got = {r.s: r for r in dr.drift_by_window(base, cur, width, step).where("feature = 'amount'")
               .withColumn("s", F.unix_seconds("window_start")).collect()}
        known = {}
        for t, amount in rows:
            second = int(t.replace(tzinfo=dt.timezone.utc).timestamp())
            first = second // (step * 60) * step * 60
            for start in range(first, second - width * 60, -step * 60):
                known.setdefault(start, []).append(amount)
        assert got.keys() == known.keys()
        assert all(got[s].n == len(v) and abs(got[s].ks_stat - ks(amounts, v)) < 1e-12 for s, v in known.items())


def test_sliding_windows_take_the_rows_apart_once(spark):
    rnd = random.Random(5)
    base = scored(spark, rnd, 50)
    plan = dr.drift_by_window(base, base)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan  # what is left to do reads counts that are kept
