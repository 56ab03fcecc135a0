"""Online learner and threshold bandit."""

import datetime as dt
import math
import random

from riskloom.operators import online as ol
from riskloom.operators import scored as sc

FB = ("event_id string, fraud_score double, merchant_category int, hour int, chosen_threshold double, "
      "actual_label int, predicted_fraud boolean, recorded_at timestamp")


def feedback(spark):
    rows = []
    for i in range(60):
        rows.append((f"e{i}", (i % 10) / 10, i % 9, i % 24, [0.3, 0.325, 0.5, 0.71, 0.33][i % 5],
                     None if i % 11 == 0 else i % 2, i % 3 == 0, dt.datetime(2025, 4, 1 + i % 4)))
    return spark.createDataFrame(rows, FB)


def test_bandit_arms_additivity_and_cold_start(spark):
    ctx = ol.bandit_context(feedback(spark))
    arms = {r.event_id: r.arm for r in ctx.collect()}
    assert arms["e1"] == 0.3 and arms["e2"] == 0.5 and arms["e3"] == 0.7 and arms["e4"] == 0.35
    whole = {r.arm: r for r in ol.bandit_fit(ctx).collect()}
    h1 = {r.arm: r for r in ol.bandit_fit(ctx.where("event_id < 'e3'")).collect()}
    h2 = {r.arm: r for r in ol.bandit_fit(ctx.where("event_id >= 'e3'")).collect()}
    for a, r in whole.items():
        merged = [x + y - (1.0 if i % 5 == 0 else 0.0) for i, (x, y) in enumerate(zip(h1[a].a, h2[a].a))]
        assert all(abs(x - y) < 1e-9 for x, y in zip(r.a, merged))
        assert r.n == h1[a].n + h2[a].n
    empty = ol.bandit_fit(ctx.where("false"))
    sel = ol.bandit_select(ctx, empty).collect()
    assert {r.selected_threshold for r in sel} == {0.3}


def test_replay_uses_only_earlier_days(spark):
    ctx = ol.bandit_context(feedback(spark))
    full = {r.event_id: r for r in ol.bandit_replay(ctx).collect()}
    first_day = min(r.day for r in full.values())
    assert all(r.selected_threshold == 0.3 for r in full.values() if r.day == first_day)
    cut = ol.bandit_replay(ctx.where(ctx.day <= dt.date(2025, 4, 2))).collect()
    for r in cut:
        assert abs(full[r.event_id].ucb - r.ucb) < 1e-12


def test_flag_rate_ema_known_answer(spark):
    rows = [("a", dt.datetime(2025, 4, 1, 0, 0, i), "v1", bool(f)) for i, f in enumerate([1, 0, 1])]
    rows += [("b", dt.datetime(2025, 4, 1, 0, 0, i), "v2", True) for i in range(30)]
    df = spark.createDataFrame(rows, "event_id string, scored_at timestamp, model_version string, is_fraud boolean")
    got = sorted((r.model_version, r.scored_at, r.flag_rate_ema) for r in sc.flag_rate_ema(df).collect())
    v1 = [x[2] for x in got if x[0] == "v1"]
    assert [round(x, 6) for x in v1] == [0.1, 0.09, 0.181]
    v2 = [x[2] for x in got if x[0] == "v2"]
    assert abs(v2[-1] - (1 - 0.9 ** 30)) < 1e-12


def test_feedback_buffer_batches(spark):
    # Made-up feedback rows; some are malformed on purpose.
    rows = []
    for i in range(250):
        f = [float(i % 7)] * 21
        if i % 50 == 0:
            f = f[:20]
        label = 2 if i % 61 == 0 else i % 2
        rows.append((f, label, 1_700_000_000.0 + i))
    df = spark.createDataFrame(rows, "features array<float>, label int, timestamp double")
    out = ol.feedback_buffer(df).collect()
    assert len(out) == 200 and {r.batch_id for r in out} == {0, 1}
    assert ol.skipped_examples(df).collect()[0].skipped == 5 + 5 - 1  # row 0 breaks both rules
    z = ol.standardize(ol.feedback_buffer(df)).where("batch_id = 0").collect()
    assert abs(sum(r.z[0] for r in z) / len(z)) < 1e-9


def outcomes(spark, n):
    """Made-up outcomes, reported one a minute: every fifth is a fraud, which the first two features show."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        fraud = int(i % 5 == 0)
        f = [rng.gauss(2 * fraud if k < 2 else 0, 1) for k in range(21)]
        rows.append((f"e{i:04d}", 60.0 * i, fraud, f if i != 7 else f[:20], 0.5))
    return spark.createDataFrame(rows, "event_id string, seconds double, label int, features array<double>, base_score double")


def test_learning_in_several_runs_equals_one(spark, tmp_path):
    whole = outcomes(spark, 1551)
    one = {r.event_id: r for r in ol.learn_from_examples(whole, str(tmp_path / "one")).collect()}
    for upto in (333, 333, 1021, 1551, 1551):  # repeated runs learn nothing twice
        parts = {r.event_id: r for r in ol.learn_from_examples(whole.limit(upto).where(f"seconds < {60 * upto}"), str(tmp_path / "parts")).collect()}
    assert parts.keys() == one.keys() and len(one) == 1500 and "e0007" not in one
    assert all(parts[e].batch_id == r.batch_id and abs(parts[e].online_score - r.online_score) < 1e-9 for e, r in one.items())
    assert {r.online_score for r in one.values() if r.batch_id == 0} == {0.5}
    late = [r for r in one.values() if r.batch_id >= 10]
    frauds, others = ([r.online_score for r in late if r.label == y] for y in (1, 0))
    assert sum(a > b for a in frauds for b in others) > 0.9 * len(frauds) * len(others)
    models = spark.read.parquet(str(tmp_path / "parts" / "models"))
    assert models.count() == 15 and models.where("batch_size <> 100 or size(mean) <> 21 or update_count <> batch_id + 1").count() == 0


def test_a_step_follows_the_gradient(spark):
    """Two rows with one feature set: the first step from zeros is half the weighted residuals."""
    rows = [(0, 5.0, 1, [1.0] + [0.0] * 20), (0, 6.0, 0, [-1.0] + [0.0] * 20)]
    [step] = ol.learned_batches(spark.createDataFrame(rows, "batch_id long, timestamp double, label int, z array<double>")).collect()
    assert abs(step.after[0] - 0.1 * 0.5) < 1e-12 and abs(step.after[21] - 0.1 * 0.5 * 49 / 51) < 1e-12
    assert abs(step.loss - math.log(2)) < 1e-12 and step.batch_time == 6.0 and step.fraud_rate == 0.5
    z = spark.createDataFrame(rows, "batch_id long, timestamp double, label int, z array<double>")
    assert {r.online_score for r in ol.online_score(z, step.after[:21], step.after[21], 6.0, 6.0 + 86401).collect()} == {0.5}
    scores = [r.online_score for r in ol.online_score(z, step.after[:21], step.after[21], 6.0, 7.0).orderBy("timestamp").collect()]
    assert scores[0] > scores[1] and abs(scores[0] - 1 / (1 + math.exp(-step.after[0] - step.after[21]))) < 1e-12


def test_batch_statistics(spark):
    rows = [(0, 1.0, 1), (0, 3.0, 0), (0, 2.0, 0), (1, 4.0, 1)]
    got = ol.batch_stats(spark.createDataFrame(rows, "batch_id long, timestamp double, label int")).orderBy("batch_id").collect()
    assert [(r.update_count, r.batch_size, r.fraud_rate) for r in got] == [(1, 3, 0.3333), (2, 1, 1.0)]
