"""Trailing-window velocity against a brute-force definition."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from riskloom.operators.velocity import velocity_frames

EPOCH = dt.datetime(2025, 4, 1)
SCHEMA = ("event_id string, timestamp timestamp, card_id string, merchant_id string, country_code string, "
          "amount double")


def brute(rows):
    out = {}
    for e, t, c, m, k, a in rows:
        def frame(w):
            return [r for r in rows if r[2] == c and ((t - w <= r[1] < t) or (r[1] == t and r[0] <= e))]
        res = {}
        for name, w in (("1m", 60000), ("5m", 300000), ("1h", 3600000), ("24h", 86400000)):
            res[f"tx_count_{name}"] = len(frame(w))
        f1, f24 = frame(3600000), frame(86400000)
        c1 = sum(round(r[5] * 100) for r in f1)
        res["amount_sum_1h"] = c1 / 100
        res["amount_sum_24h"] = sum(round(r[5] * 100) for r in f24) / 100
        res["amount_avg_1h"] = float((Decimal(c1) / len(f1) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP))
        res["amount_max_1h"] = max(r[5] for r in f1)
        res["distinct_merchants_1h"] = len({r[3] for r in f1})
        res["distinct_countries_1h"] = len({r[4] for r in f1})
        out[e] = res
    return out


def to_df(spark, rows):
    return spark.createDataFrame([(e, EPOCH + dt.timedelta(milliseconds=t), c, m, k, a)
                                  for e, t, c, m, k, a in rows], SCHEMA)


def test_known_answer_ties_and_boundary(spark):
    rows = [("a", 0, "c", "m1", "US", 1.0), ("b", 0, "c", "m1", "US", 1.0),
            ("c", 60000, "c", "m2", "us", 1.0), ("d", 60001, "c", "m2", "US", 1.0)]
    got = {r.event_id: r.tx_count_1m for r in velocity_frames(to_df(spark, rows)).collect()}
    assert [got[k] for k in "abcd"] == [1, 2, 3, 2]


def assert_brute_force(spark, rows):
    expected = brute(rows)
    got = velocity_frames(to_df(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        for k, v in expected[r.event_id].items():
            assert abs(getattr(r, k) - v) < 1e-9, (r.event_id, k, getattr(r, k), v)


def test_random_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        card = "hot" if rnd.random() < 0.4 else f"c{rnd.randint(0, 5)}"
        t = rnd.randint(0, 3 * 86400000) // 1000 * 1000 * rnd.choice([1, 1, 1, 0]) + rnd.choice([0, 0, 1])
        rows.append((f"e{i:04d}", t, card, f"m{rnd.randint(0, 6)}", rnd.choice(["US", "GB", "us"]),
                     round(rnd.uniform(0.01, 500), 2)))
    assert_brute_force(spark, rows)


def test_a_card_with_half_of_all_rows_within_hours(spark):
    """Frames that begin and end on full hours, on each other and a millisecond beside."""
    rnd = random.Random(8)
    rows = []
    for i in range(900):
        card = "hot" if i % 2 else f"c{rnd.randint(0, 200)}"
        t = rnd.randint(0, 27) * 3600000 + rnd.choice([0, 1, -1, 1800000, 60000, rnd.randint(0, 3599999)])
        rows.append((f"e{i:04d}", max(t, 0), card, f"m{rnd.randint(0, 12)}", rnd.choice(["US", "GB", "us", "FR"]),
                     rnd.randint(1, 40) / 4))
    assert_brute_force(spark, rows)


def test_rows_are_framed_in_smaller_tasks_than_other_shuffles_have(spark):
    rows = spark.createDataFrame([("e", EPOCH, "c", "m", "US", 1.0)], SCHEMA)
    plan = velocity_frames(rows)._jdf.queryExecution().executedPlan().toString()
    framing = re.search(r"hashpartitioning\(_key#\d+, _hour#\d+L, (\d+)\), REPARTITION", plan)
    assert int(framing[1]) > int(spark.conf.get("spark.sql.shuffle.partitions"))
