"""Alarms on the model's own measures."""

import datetime as dt

from riskloom.operators import health
from riskloom.plans import monitoring
from riskloom.plans.decisions import scored_first

DAY = dt.datetime(2025, 4, 1)


def at(minute):
    return DAY + dt.timedelta(minutes=minute)


def test_alarms_against_minute_by_minute_definition(spark):
    readings = {"a": {-30: 0.2, 3: 0.1, 20: 0.16, 24: 0.3, 26: 0.15, 50: 0.9}, "b": {10: 0.5, 15: 0.1, 40: 0.5, 46: 0.0, 70: 1.0}}
    rows = [("flag_rate", v, at(m), x) for v, r in readings.items() for m, x in r.items()]
    df = spark.createDataFrame(rows, "measure string, model_version string, minute timestamp, value double")
    expected = set()
    for version, known in readings.items():
        run = 0
        for m in range(1, 62):
            past = [t for t in known if t <= m]
            holds = m <= 60 and bool(past) and known[max(past)] > 0.15
            if run >= 6 and not holds:
                expected.add((version, at(m - run + 5), at(m) if m <= 60 else None))
            run = run + 1 if holds else 0
    got = {(r.model_version, r.fired_at, r.resolved_at) for r in health.held_alerts(df, DAY, at(60)).collect()}
    assert got == expected and len(got) == 3


def test_drift_readings_equal_the_hourly_check(spark, sf001):
    rows = scored_first(spark, sf001)
    base = rows.where("timestamp >= '2025-04-01' and timestamp < '2025-04-16'")
    end = dt.datetime(2025, 4, 28, 12)
    found = {r.minute: r.value for r in health.drift_readings(base, rows, end - dt.timedelta(hours=6), end).collect()}
    assert found
    for minute in (min(found), max(found)):
        check = monitoring.drift_check(spark, sf001, as_of=minute).first()
        assert abs(check.drift_share - found[minute]) < 1e-9
