"""Latency profiles and rolling windows against direct definitions."""

import datetime as dt

import numpy as np

from riskloom.operators import telemetry as tm

SCHEMA = ("request_id string, received_at timestamp, config string, path string, status_code int, "
          "parse_ms double, feature_ms double, infer_ms double, build_ms double, total_ms double")


def log(spark, n=240):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(n):
        ok = i % 13 != 0
        f, inf = float(rng.uniform(0, 5)), float(rng.gamma(2, 15))
        rows.append((f"r{i:04d}", dt.datetime(2025, 4, 1, 0, 0) + dt.timedelta(seconds=17 * i),
                     "prod" if i % 2 else "local", "primary", 200 if ok else 500, 0.1,
                     f if ok else None, inf if ok else None, 0.2 if ok else None, f + inf + 0.3))
    return spark.createDataFrame(rows, SCHEMA), rows


def test_percentiles_interpolate(spark):
    df, rows = log(spark)
    got = {(r.config, r.stage): r for r in tm.latency_summary(df).collect()}
    vals = [r[9] for r in rows if r[2] == "prod"]
    for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
        assert abs(getattr(got[("prod", "total_ms")], col) - round(float(np.quantile(vals, q)), 2)) <= 0.01
    assert got[("prod", "feature_ms")].n == sum(1 for r in rows if r[2] == "prod" and r[6] is not None)


def test_histogram_cumulative_and_rolling(spark):
    df, rows = log(spark)
    h = tm.latency_histogram(df).collect()
    for cfg in ("prod", "local"):
        counts = [r["count"] for r in sorted((r for r in h if r.config == cfg), key=lambda r: r.le)]
        assert counts == sorted(counts) and len(counts) == 20
    er = {r.minute: r for r in tm.rolling_error_rate(df).collect()}
    m = dt.datetime(2025, 4, 1, 0, 30)
    inside = [r for r in rows if m - dt.timedelta(minutes=5) < r[1] <= m]
    assert er[m].requests == len(inside) and er[m].errors == sum(1 for r in inside if r[4] == 500)


def test_sustained_alert_runs(spark):
    mins = [dt.datetime(2025, 4, 1, 0, k) for k in (0, 1, 2, 3, 5, 6)]
    p95 = spark.createDataFrame([(m, 120.0) for m in mins], "minute timestamp, p95_ms double")
    err = spark.createDataFrame([(mins[0], 0.0)], "minute timestamp, error_rate double")
    got = sorted((r.alert, r.fired_at, r.resolved_at) for r in tm.sustained_alerts(p95, err).collect())
    assert ("latency_high", mins[2], dt.datetime(2025, 4, 1, 0, 4)) in got
    assert ("latency_critical", mins[1], dt.datetime(2025, 4, 1, 0, 4)) in got
    assert ("latency_critical", mins[5], dt.datetime(2025, 4, 1, 0, 7)) in got
    assert not any(a == "latency_high" and f == mins[4] for a, f, _ in got)
