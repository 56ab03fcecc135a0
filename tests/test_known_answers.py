"""Small inputs made up for the tests, with answers worked out by hand: profiles, splits, lookups, parity, service levels, promotion."""

import datetime as dt
import hashlib

from riskloom.operators import feature_store as fs
from riskloom.operators import profiles, scored, telemetry, training
from riskloom.plans import decisions, monitoring, streams


def day(d, hour=0):
    return dt.datetime(2025, 4, d, hour, tzinfo=dt.timezone.utc)


def rounded(df, *order):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.orderBy(*order).collect()]


def test_profiles_use_the_days_before_the_cut_off(spark):
    tx = spark.createDataFrame([
        ("e1", day(2), "a", "m", 10.0, "DE"), ("e2", day(3), "a", "m", 20.01, "FR"), ("e3", day(4), "a", "n", 5.0, "FR"),
        ("e4", day(5), "a", "n", 5.0, "IT"), ("e5", day(6), "a", "n", 5.0, "ES"), ("e6", day(20), "a", "m", 900.0, "US"),
        ("e7", day(1), "b", "m", 7.0, "US")], "event_id string, timestamp timestamp, card_id string, merchant_id string, amount double, country_code string")
    labels = spark.createDataFrame([("e1", 1, day(5)), ("e2", 1, day(5)), ("e2", 0, day(6)), ("e3", 1, day(21))],
                                   "event_id string, label int, reported_at timestamp")
    # Ties between countries go by name; e6 and the last report come after the cut-off, e7 before the 15 days.
    assert rounded(profiles.card_profiles(tx, labels, day(17), 15), "card_id") == [("a", 5, 9.0, "FR,DE,ES", round(1.2 / 15, 6))]
    assert rounded(profiles.merchant_profiles(tx, labels, day(17), 15), "merchant_id") == [("m", 0.5, 15.01, 2), ("n", 0.0, 5.0, 3)]
    assert profiles.card_profiles(tx.where("false"), labels).count() == profiles.merchant_profiles(tx.where("false"), labels).count() == 0


def test_splits_and_folds(spark):
    rows = [(f"e{i:02d}", day(1 + i // 4), int(i % 5 == 0)) for i in range(25)]  # four rows share each time
    train = spark.createDataFrame(rows, "event_id string, timestamp timestamp, is_fraud int")
    assert rounded(training.class_balance(train), "n_rows")[0][:3] == (25, 5, 0.2)
    assert rounded(training.class_balance(train.where("false")), "n_rows")[0][:3] == (0, 0, None)
    held = {r.event_id for r in training.holdout_split(train).collect() if r.split == "validation"}
    assert held == {"e22", "e23", "e24"}
    ranked = {y: sorted((r[0] for r in rows if r[2] == y), key=lambda e: hashlib.md5(e.encode()).hexdigest()) for y in (0, 1)}
    test = {r.event_id for r in training.stratified_split(train).collect() if r.split == "test"}
    assert test == {*ranked[0][:4], *ranked[1][:1]}
    folds = {r.event_id: r.fold for r in training.cv_folds(train).collect()}
    assert folds == {e: i % 5 for y in (0, 1) for i, e in enumerate(ranked[y])}
    assert training.holdout_split(train.where("false")).count() == training.cv_folds(train.where("false")).count() == 0


def test_merchant_lookup_and_parity(spark):
    tx = spark.createDataFrame([("e1", "m"), ("e2", "gone"), ("e3", None)], "event_id string, merchant_id string")
    snapshot = spark.createDataFrame([("m", 0.25, 12.5)], "merchant_id string, fraud_rate_30d float, avg_amount float")
    assert rounded(fs.enrich_merchant(tx, snapshot), "event_id") == [("e1", "m", 0.25, 12.5), ("e2", "gone", 0.0, 0.0), ("e3", None, 0.0, 0.0)]
    again = spark.createDataFrame([("v1", "a", 0.5, day(1), 1.0), ("v1", "a", 0.50005, day(2), 1.0), ("v1", "a", 0.6, day(3), 1.0),
                                   ("v2", "a", 0.1, day(1), 1.0), ("v2", "b", 0.9, day(1), 1.0)],
                                  "model_version string, event_id string, fraud_score double, scored_at timestamp, inference_latency_ms double")
    assert rounded(scored.score_parity(again), "model_version") == [("v1", 1, 0.1, 1, False), ("v2", 0, 0.0, 0, True)]


def test_service_levels(spark):
    rows = [("c", day(1) + dt.timedelta(seconds=i), 500 if i == 4 else 200, t) for i, t in enumerate([10.0, 20.0, 20.0, 70.0, 999.0])]
    log = spark.createDataFrame(rows, "config string, received_at timestamp, status_code int, total_ms double")
    assert rounded(telemetry.latency_cdf(log), "total_ms") == [("c", 10.0, 1, 0.25), ("c", 20.0, 3, 0.75), ("c", 70.0, 4, 1.0)]
    assert rounded(telemetry.sla_report(log), "config") == [("c", 5, 1, 20.0, 1.25, 20.0, 62.5, 68.5, False)]
    assert rounded(telemetry.load_test_report(log), "config") == [("c", 5, 1, 20.0, 1.25, 30.0, 20.0, 62.5, 68.5, 70.0, False)]
    assert rounded(telemetry.sla_report(log, slow_ms=50), "config") == [("c", 5, 2, 40.0, 1.25, 20.0, 20.0, 20.0, True)]


def test_promotion_verdicts(spark, tmp_path):
    """Four staging models: one just registered, one without labelled events, one as good as the primary, one worse."""
    base, seconds = str(tmp_path), day(10).timestamp()
    store = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    store("model_versions", [("new", "staging", day(12, 0) - dt.timedelta(minutes=5)), ("idle", "staging", day(1)), ("good", "staging", day(1)),
                             ("bad", "staging", day(1)), ("old", "production", day(1))], "version string, alias string, registered_at timestamp")
    scores = {"good": [0.1, 0.2, 0.8, 0.9], "bad": [0.9, 0.8, 0.2, 0.1], "new": [0.1, 0.2, 0.8, 0.9]}
    store("shadow_results", [(v, f"e{i}", seconds, s) for v, all_ in scores.items() for i, s in enumerate(all_)],
          "shadow_model_version string, event_id string, timestamp double, shadow_score double")
    store("fraud_labels", [(f"e{i}", int(i > 1), day(11)) for i in range(4)], "event_id string, label int, reported_at timestamp")
    store("scored_events", [(f"e{i}", day(10), day(10), 1.0, i / 10) for i in range(4)],
          "event_id string, timestamp timestamp, scored_at timestamp, inference_latency_ms double, fraud_score double")
    got = {r.version: r.verdict for r in decisions.shadow_promotion(spark, base, as_of=day(12)).collect()}
    assert got == {"new": "wait", "idle": "hold", "good": "promote", "bad": "block"}


def test_drift_windows_close_once(spark, sf0001, tmp_path):
    """Traffic comes in two increments; windows written after the first one stay, and all equal the batch result."""
    events = spark.read.parquet(f"{sf0001}/scored_events.parquet").where("timestamp < '2025-04-28'")
    source, root = str(tmp_path / "scored_events.parquet"), str(tmp_path / "work")
    events.where("timestamp < '2025-04-27'").coalesce(1).write.parquet(source)
    first = streams.stream_drift_by_window(spark, str(tmp_path), root)
    closed = spark.read.parquet(f"{root}/windows").drop("batch")
    early = closed.collect()
    assert 0 < len(early) < first.count()
    events.where("timestamp >= '2025-04-27'").coalesce(1).write.mode("append").parquet(source)
    whole = {(r.window_start, r.feature): (r.window_end, r.n, round(r.ks_stat, 9), r.drifted) for r in streams.stream_drift_by_window(spark, str(tmp_path), root).collect()}
    batch = monitoring.drift_by_window(spark, str(tmp_path)).collect()
    assert whole == {(r.window_start, r.feature): (r.window_end, r.n, round(r.ks_stat, 9), r.drifted) for r in batch}
    windows = spark.read.parquet(f"{root}/windows")
    assert windows.count() == windows.select("window_start", "feature").distinct().count() > len(early)

