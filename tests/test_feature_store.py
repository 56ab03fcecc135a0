"""Snapshots, lookups and the point-in-time join against direct definitions."""

import datetime as dt

from riskloom.operators import feature_store as fs

D = dt.datetime


def view(spark, rows):
    return spark.createDataFrame(rows, "card_id string, risk_score float, avg_spend_30d float, "
                                       "typical_countries string, event_timestamp timestamp, created timestamp")


def test_latest_ttl_and_ties(spark):
    rows = [("a", 0.1, 10.0, "US", D(2025, 4, 20), D(2025, 4, 20)),
            ("a", 0.2, 20.0, "US, CA", D(2025, 4, 25), D(2025, 4, 25)),
            ("a", 0.3, 30.0, "GB", D(2025, 4, 25), D(2025, 4, 26)),
            ("b", 0.5, 5.0, "", D(2025, 3, 1), D(2025, 3, 1)),
            ("c", None, None, None, D(2025, 5, 2), D(2025, 5, 2))]
    snap = {r.card_id: r for r in fs.latest_card_features(view(spark, rows)).collect()}
    assert set(snap) == {"a"} and abs(snap["a"].risk_score - 0.3) < 1e-6
    tx = spark.createDataFrame([("e1", "a"), ("e2", "zz")], "event_id string, card_id string")
    enr = {r.event_id: r for r in fs.enrich_card(tx, fs.latest_card_features(view(spark, rows))).collect()}
    assert enr["e1"].card_typical_countries == ["GB"]
    assert enr["e2"].card_risk_score == 0.0 and enr["e2"].card_typical_countries == []
    snap2 = fs.latest_card_features(view(spark, rows[:2]), D(2025, 4, 25, 12))
    e3 = fs.enrich_card(tx, snap2).where("event_id = 'e1'").collect()[0]
    assert e3.card_typical_countries == ["US", " CA"]


def test_point_in_time_never_sees_the_future(spark):
    rows = []
    for day in range(1, 60, 3):
        for card in ("a", "b"):
            rows.append((card, float(day), float(day), f"C{day}", D(2025, 3, 1) + dt.timedelta(days=day),
                         D(2025, 3, 1) + dt.timedelta(days=day, hours=1)))
    v = view(spark, rows)
    tx_rows = [(f"e{i}", D(2025, 3, 1) + dt.timedelta(hours=7 * i), "a" if i % 3 else "b") for i in range(220)]
    tx = spark.createDataFrame(tx_rows, "event_id string, timestamp timestamp, card_id string")
    got = {r.event_id: r for r in fs.point_in_time_join(tx, v, "card_id", fs.CARD_VALUES, bucket_days=2).collect()}
    for e, t, c in tx_rows:
        cur = [r for r in rows if r[0] == c and t - dt.timedelta(days=30) <= r[4] <= t]
        want = max(cur, key=lambda r: (r[4], r[5]))[1] if cur else None
        assert got[e].risk_score == want, (e, t)


def test_a_snapshot_goes_on_from_the_last_version(spark, tmp_path):
    """The second run gets a view without the rows that the first one folded."""
    import datetime as dt
    from riskloom.operators import feature_store as fs
    day = lambda d: dt.datetime(2025, 4, d, tzinfo=dt.timezone.utc)
    schema = "card_id string, risk_score float, avg_spend_30d float, typical_countries string, event_timestamp timestamp, created timestamp"
    rows = [("a", 0.1, 1.0, "DE", day(1), day(1)), ("b", 0.2, 2.0, "FR", day(3), day(3)), ("b", 0.3, 2.0, "FR", day(3), day(4)),
            ("c", 0.4, 1.0, "DE", day(9), day(9)), ("a", 0.5, 1.0, "DE", day(8), day(8)), ("d", 0.6, 1.0, "DE", day(20), day(20))]
    view = spark.createDataFrame(rows, schema)
    fold = lambda v, start, end: {(r.card_id, round(r.risk_score, 1)) for r in fs.fold_into_snapshots(
        v, str(tmp_path), "cards", "card_id", fs.CARD_VALUES, f"2025-04-{start}T00:00:00Z", f"2025-04-{end}T00:00:00Z").collect()}
    assert fold(view.where("event_timestamp < '2025-04-05'"), "02", "05") == {("a", 0.1), ("b", 0.3)}
    later = view.where("event_timestamp > '2025-04-05'")
    assert fold(later, "05", "10") == {("a", 0.5), ("b", 0.3), ("c", 0.4)}
    assert fold(view.where("false"), "05", "10") == {("a", 0.5), ("b", 0.3), ("c", 0.4)}
    assert fold(view.where("false"), "02", "05") == {("a", 0.1), ("b", 0.3)}
