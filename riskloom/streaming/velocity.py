"""Velocity as it stood when each transaction was delivered.

A frame holds what the card's earlier deliveries had brought by then.  So a frame is
bounded twice: by event time and by the order of delivery.

Plan.  A card's rows go to their own day, and as copies to the day after, whose frames
can begin in it.  A task holds two days of a card at most, and answers all frames of
its days together.  It lays out the rows in the order of time and cuts them into blocks of
1, 2, 4 ... rows, each in the order of delivery with running totals.  A frame is made up
of a few blocks, and a binary search finds how much of each had been delivered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import cents_to_amount, epoch_ms, mean_cents_2dp, to_cents
from riskloom.functions.constants import DAY_MS, HOUR_MS, VELOCITY_FIELDS
from riskloom.operators.velocity import COUNT_WIDTHS, TASKS_PER_PARTITION

#: A transaction leaves the frames once it is this far behind its card's newest one.
RETENTION_MS = DAY_MS + HOUR_MS
#: Rows that are framed together, unless a card's day holds more.
ROWS_TOGETHER = 200_000
DELIVERY = ("broker_ts", "topic_partition", "msg_offset")
FRAMES = ("event_id string, timestamp timestamp, card_id string, " + ", ".join(f"n_{w} long" for w in COUNT_WIDTHS)
          + ", cents_1h long, cents_24h long, most_1h long, merchants long, countries long")


def delivered_totals(rank: np.ndarray, values: list[np.ndarray], first: np.ndarray, last: np.ndarray,
                     upto: np.ndarray, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values``, and the largest of ``sizes``, over the places ``first`` to ``last`` - 1 with a rank of at most ``upto``.

    ``rank`` numbers the places from 0 in the order of delivery.  Without such a place the largest is -1.
    """
    n, first, last = len(rank), first.copy(), last.copy()
    sums, largest = np.zeros((len(values), len(first)), "i8"), np.full(len(first), -1)
    level = 0
    while (first < last).any():
        block = np.arange(n) >> level
        by = np.argsort(block * n + rank)
        keys = (block * n + rank)[by]
        running = [np.append(0, np.cumsum(v[by])) for v in values]
        top = None if sizes is None else np.maximum.accumulate(sizes[by] + block * n)

        def add(asked: np.ndarray, at: np.ndarray) -> None:
            end, begin = np.searchsorted(keys, at * n + upto[asked], "right"), at << level
            for total, r in zip(sums, running):
                total[asked] += r[end] - r[begin]
            if top is not None:
                some = end > begin
                largest[asked[some]] = np.maximum(largest[asked[some]], top[end[some] - 1] - at[some] * n)

        left = np.flatnonzero((first < last) & (first & 1 == 1))
        add(left, first[left])
        first[left] += 1
        right = np.flatnonzero((first < last) & (last & 1 == 1))
        last[right] -= 1
        add(right, last[right])
        first, last, level = first >> 1, last >> 1, level + 1
    return sums, largest


def hours_added(codes: np.ndarray, at: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row that adds a value to some trailing hour: the first and last such time, and the row's rank.

    A value is present for an hour after each of its rows.  A row adds what its
    neighbours in time that were delivered before it leave open, which is one stretch.
    """
    before, after = np.full(len(at), -RETENTION_MS), np.full(len(at), np.iinfo("i8").max)
    waiting: list[int] = []
    for i in np.lexsort((rank, at, codes)).tolist():
        if waiting and codes[waiting[-1]] != codes[i]:
            waiting = []
        while waiting and rank[waiting[-1]] > rank[i]:
            after[waiting.pop()] = at[i]
        if waiting:
            before[i] = at[waiting[-1]]
        waiting.append(i)
    begin, end = np.maximum(at, before + HOUR_MS + 1), np.minimum(at + HOUR_MS, after - 1)
    adds = (begin <= end) & (codes >= 0)
    return begin[adds], end[adds], rank[adds]


def _frames(rows: pd.DataFrame) -> pd.DataFrame:
    """The frames of the rows marked ``asked``; ``rows`` holds whole days of cards, one after another."""
    day = np.cumsum((rows["card_id"] != rows["card_id"].shift()) | (rows["day"] != rows["day"].shift())).to_numpy()
    # Days lie far apart on one time axis, so that no frame reaches into another one.
    start = day * (4 * DAY_MS)
    rows = rows.assign(start=start, at=start + rows["ms"] - (rows["day"] - 1) * DAY_MS)
    rows = rows.sort_values(["new", "broker_us", "topic_partition", "msg_offset"]).assign(rank=np.arange(len(rows)))
    rows = rows.sort_values(["at", "rank"], ignore_index=True)
    at, rank, cents = (rows[c].to_numpy() for c in ("at", "rank", "cents"))
    asked = np.flatnonzero(rows["asked"])
    t, upto = at[asked], rank[asked]
    kept_from = t - rows["ms"].to_numpy()[asked] + rows["newest"].to_numpy()[asked] - RETENTION_MS
    alone = kept_from > t

    widths = list(COUNT_WIDTHS.values())
    first = np.concatenate([np.searchsorted(at, np.maximum(t - w, kept_from)) for w in widths])
    last = np.tile(np.searchsorted(at, t, "right"), len(widths))
    amounts, size = np.unique(cents, return_inverse=True)
    (n, total), largest = delivered_totals(rank, [np.ones(len(at), "i8"), cents], first, last, np.tile(upto, len(widths)), size)
    n, total, largest = (x.reshape(len(widths), -1) for x in (n, total, largest))
    hour, whole = list(COUNT_WIDTHS).index("1h"), list(COUNT_WIDTHS).index("24h")

    found = {}
    for name, column in (("merchants", "merchant_id"), ("countries", "country_code")):
        codes = pd.factorize(rows[column])[0]
        present = np.zeros(len(asked), "i8")
        begin, end, added = hours_added(codes, at, rank)
        for edge, side, sign in ((begin, "right", 1), (end, "left", -1)):
            by = np.argsort(edge)
            place = np.empty(len(by), "i8")
            delivered = np.argsort(added[by])
            place[delivered] = np.arange(len(by))
            known = np.searchsorted(np.sort(added), upto, "right") - 1
            counts, _ = delivered_totals(place, [np.ones(len(by), "i8")], np.searchsorted(edge[by], rows["start"].to_numpy()[asked]),
                                         np.searchsorted(edge[by], t, side), known)
            present += sign * counts[0]
        # The few that come a day late see less than an hour, and look through it.
        for i in np.flatnonzero(kept_from > t - HOUR_MS):
            frame = slice(first.reshape(len(widths), -1)[hour, i], last[i])
            seen = codes[frame][rank[frame] <= upto[i]]
            present[i] = len(np.unique(seen[seen >= 0])) if not alone[i] else codes[asked[i]] >= 0
        found[name] = present

    own = cents[asked]
    return rows.loc[asked, ["event_id", "timestamp", "card_id"]].assign(
        **{f"n_{w}": np.where(alone, 1, n[i]) for i, w in enumerate(COUNT_WIDTHS)},
        cents_1h=np.where(alone, own, total[hour]), cents_24h=np.where(alone, own, total[whole]),
        most_1h=np.where(alone, own, amounts[largest[hour]]), **found)


def _whole_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted batches put together until they hold enough rows, cut where a card's day ends."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_TOGETHER:
            rows = pd.concat(held, ignore_index=True)
            last = (rows["card_id"] == rows["card_id"].iloc[-1]) & (rows["day"] == rows["day"].iloc[-1])
            if not last.all():
                yield rows[~last]
            held = [rows[last]]
    if held:
        yield pd.concat(held, ignore_index=True)


def newest_delivered(new: DataFrame) -> DataFrame:
    """Add ``newest``: the latest event time, in ms, of the card's rows delivered up to each row.

    Worked out within each hour of delivery, then over the hours, so a busy card spreads over tasks.
    """
    hourly = new.withColumn("_hour", F.date_trunc("hour", "broker_ts"))
    upto = Window.partitionBy("card_id", "_hour").orderBy(*DELIVERY).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("card_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (hourly.groupBy("card_id", "_hour").agg(F.max(epoch_ms("timestamp")).alias("_most"))
             .select("card_id", "_hour", F.max("_most").over(earlier).alias("_earlier")))
    return (hourly.withColumn("_within", F.max(epoch_ms("timestamp")).over(upto)).join(hours, ["card_id", "_hour"])
            .withColumn("newest", F.greatest("_within", "_earlier")).drop("_hour", "_within", "_earlier"))


def delivered_frames(new: DataFrame, past: DataFrame | None = None, newest: DataFrame | None = None) -> DataFrame:
    """The ten velocity columns of each ``new`` transaction, from what was delivered up to it.

    ``new`` holds one row per event with its broker time, partition and offset.
    ``past`` holds the transactions that came before all of them, for the dates of the new ones
    and the day before each; ``newest`` the latest ``timestamp`` of each card among all that came before.
    A transaction counts itself, however late it is.
    """
    fields = ("event_id", "timestamp", "card_id", "merchant_id", "country_code", "amount")
    timed = newest_delivered(new)
    if newest is not None:
        known = newest.select("card_id", epoch_ms("timestamp").alias("_known"))
        timed = timed.join(known, "card_id", "left").withColumn("newest", F.greatest("newest", "_known"))
    rows = timed.select(*fields, F.unix_micros("broker_ts").alias("broker_us"), F.col("topic_partition").cast("long"),
                        F.col("msg_offset").cast("long"), "newest", F.lit(True).alias("new"))
    if past is not None:
        nothing = [F.lit(0).cast("long").alias(c) for c in ("broker_us", "topic_partition", "msg_offset", "newest")]
        rows = rows.unionByName(past.join(new.select("card_id").distinct(), "card_id", "left_semi")
                                .select(*fields, *nothing, F.lit(False).alias("new")))
    copies = rows.withColumns({"ms": epoch_ms("timestamp"), "cents": to_cents("amount"), "_later": F.explode(F.array(F.lit(0), F.lit(1)))})
    copies = copies.withColumns({"day": F.floor(F.col("ms") / DAY_MS) + F.col("_later"), "asked": F.col("new") & (F.col("_later") == 0)})

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for days in _whole_days(batches):
            yield _frames(days)

    # Sorting holds a task's rows in memory, so they go to more and smaller tasks than usual.
    tasks = TASKS_PER_PARTITION * int(new.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (copies.drop("_later", "amount").repartition(tasks, "card_id", "day").sortWithinPartitions("card_id", "day")
             .mapInPandas(look, FRAMES))
    values = {**{f"tx_count_{w}": F.col(f"n_{w}") for w in COUNT_WIDTHS},
              "amount_sum_1h": cents_to_amount(F.col("cents_1h")), "amount_avg_1h": mean_cents_2dp(F.col("cents_1h"), F.col("n_1h")),
              "amount_max_1h": cents_to_amount(F.col("most_1h")), "amount_sum_24h": cents_to_amount(F.col("cents_24h")),
              "distinct_merchants_1h": F.col("merchants"), "distinct_countries_1h": F.col("countries")}
    return found.select("event_id", "timestamp", "card_id", *[values[f].alias(f) for f in VELOCITY_FIELDS])
