"""Jobs compared with their reference SQL in DuckDB over the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from riskloom.plans import decisions, oracle, service, transactions
from riskloom.sources.tables import TABLES

JOBS = {
    "final_labels": transactions.final_labels,
    "latest_card_features": transactions.latest_card_features,
    "latest_merchant_features": transactions.latest_merchant_features,
    "traffic_counters": service.traffic_counters,
    "latency_histogram": service.latency_histogram,
    "sample_traffic": decisions.sample_traffic,
    "ensemble_score": decisions.ensemble_score,
    "recent_scored_window": decisions.recent_scored_window,
    "roc_auc": decisions.roc_auc,
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, con, name):
    df = JOBS[name](spark, sf001)
    cols = df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    res = con.execute(oracle.ORACLES[name])
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    want = sorted((tuple(norm(r[names.index(c)]) for c in cols) for r in rows), key=repr)
    assert len(got) == len(want)
    assert got == want
