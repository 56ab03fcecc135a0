"""Frames bounded by event time and by delivery, against their definition, on transactions made up for the test."""

import datetime as dt
import random

import pytest

from riskloom.functions.constants import VELOCITY_FIELDS
from riskloom.plans import streams, transactions
from riskloom.streaming.velocity import delivered_frames

START = dt.datetime(2025, 4, 3, 20, tzinfo=dt.timezone.utc)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)
SCHEMA = ("event_id string, timestamp timestamp, card_id string, merchant_id string, country_code string, "
          "amount double, broker_ts timestamp, topic_partition int, msg_offset long")


def made_up(n: int, seed: int) -> list[tuple]:
    """One busy card and some others; a third of the rows come late, by minutes up to two days, and many share a time."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        sent = START + dt.timedelta(minutes=rng.randrange(4 * 24 * 60))
        late = rng.choice([0, 0, 0, 0, 5, 90, 1470, 1490, 2900]) * MINUTE
        card = "busy" if rng.random() < 0.5 else f"c{rng.randrange(5)}"
        rows.append((f"e{i}", sent, card, f"m{rng.randrange(9)}", rng.choice(["DE", "FR", None]), rng.randrange(1, 9999) / 100,
                     sent + late, rng.randrange(3), i))
    return rows


def by_definition(rows: list[tuple]) -> dict[str, tuple]:
    found, delivered = {}, {}
    for e in sorted(rows, key=lambda r: r[6:]):
        seen = delivered.setdefault(e[2], [])
        seen.append(e)
        newest = max(r[1] for r in seen)
        kept = [r for r in seen if r is e or r[1] >= newest - 25 * HOUR]
        frame = {w: [r for r in kept if e[1] - w <= r[1] <= e[1]] for w in (MINUTE, 5 * MINUTE, HOUR, DAY)}
        cents = {w: [round(r[5] * 100) for r in frame[w]] for w in (HOUR, DAY)}
        total, n = sum(cents[HOUR]), len(cents[HOUR])
        found[e[0]] = (*[len(f) for f in frame.values()], total / 100, (2 * total + n) // (2 * n) / 100, max(cents[HOUR]) / 100,
                       sum(cents[DAY]) / 100, len({r[3] for r in frame[HOUR]} - {None}), len({r[4] for r in frame[HOUR]} - {None}))
    return found


def values(df) -> dict[str, tuple]:
    return {r.event_id: tuple(r[f] for f in VELOCITY_FIELDS) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_frames_equal_their_definition_in_one_or_two_increments(spark, seed):
    rows = sorted(made_up(1500, seed), key=lambda r: r[6:])
    expected = by_definition(rows)
    assert values(delivered_frames(spark.createDataFrame(rows, SCHEMA))) == expected
    past, new = (spark.createDataFrame(part, SCHEMA) for part in (rows[:900], rows[900:]))
    newest = past.groupBy("card_id").agg({"timestamp": "max"}).toDF("card_id", "timestamp")
    assert values(delivered_frames(new, past, newest)) == {r[0]: expected[r[0]] for r in rows[900:]}


def test_no_transactions(spark):
    assert delivered_frames(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_repair_settles_the_stored_table(spark, sf0001, tmp_path):
    root = str(tmp_path / "velocity")
    repairs = streams.repair_streamed_velocity(spark, sf0001, root)
    assert repairs.count() > 0
    true = transactions.velocity_features(spark, sf0001).select("event_id", *VELOCITY_FIELDS)
    stored = streams.corrected_velocity(spark, root).select(*true.columns)
    assert stored.count() == true.count() and stored.exceptAll(true).count() == 0
    assert streams.repair_streamed_velocity(spark, sf0001, root).count() == 0


def test_frames_are_sorted_in_more_tasks_than_a_usual_shuffle_has(spark):
    new = spark.createDataFrame(made_up(50, 3), SCHEMA)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert delivered_frames(new).rdd.getNumPartitions() >= 8 * usual
