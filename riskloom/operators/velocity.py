"""Per-card trailing-window velocity features.

For a transaction ``e`` of card ``c`` at epoch millisecond ``t`` the frame of
width ``w`` holds ``c``'s transactions with time in ``[t - w, t)`` plus those at
exactly ``t`` whose event id is not after ``e``'s.  A later transaction never
counts, however late it arrived.

Plan.  Each row goes to the partition of its card and hour, and as narrow copies to
the two later hours whose frames can begin within its own: the next one (frames of up
to an hour) and the one a day later.  The hours in between count as totals.  So a task
holds three hours of a card at most, however busy it is.  Within a partition all frames
start at its first row, which Spark evaluates in one pass:

* counts and sums are differences of two such frames, before the row and before
  its frame; rows of the same millisecond are added in the order of their ids;
* the hourly maximum is that of the row's own hour so far and that of the rest of the
  hour before, which is worked out backwards once;
* a merchant or country counts up when it enters the hour and down when an hour has
  passed without it.  The number of distinct ones is the sum of both.

Money is summed as integer cents so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import epoch_ms, mean_cents_2dp, to_cents
from riskloom.functions.constants import DAY_MS, HOUR_MS, MINUTE_MS, VELOCITY_FIELDS

COUNT_WIDTHS = {"1m": MINUTE_MS, "5m": 5 * MINUTE_MS, "1h": HOUR_MS, "24h": DAY_MS}
DAY_HOURS = DAY_MS // HOUR_MS
#: Tasks that frame rows, for each of the session's shuffle partitions.
TASKS_PER_PARTITION = 12


def _by_hour(tx: DataFrame, key: str, ts: str, event_id: str, amount: str, merchant: str, country: str) -> DataFrame:
    """Each row in its own hour (``_ago`` 0), and narrow copies in the hours whose frames begin in it."""
    base = tx.select(
        F.col(key).alias("_key"), F.col(event_id).alias("_id"),
        F.col(merchant).alias("_merchant"), F.col(country).alias("_country"),
        epoch_ms(ts).alias("_ms"), to_cents(amount).alias("_cents"),
        F.struct(*[F.col(c) for c in tx.columns]).alias("_row"))
    copies = base.withColumn("_ago", F.explode(F.array(F.lit(0), F.lit(1), F.lit(DAY_HOURS))))
    hour = F.floor(F.col("_ms") / HOUR_MS).cast("long") + F.col("_ago")
    return copies.withColumn("_hour", hour).withColumn("_row", F.when(F.col("_ago") == 0, F.col("_row")))


def _hours_between(rows: DataFrame) -> DataFrame:
    """Count and sum of the whole hours between the copied ones, for each card and hour."""
    totals = rows.where("_ago = 0").groupBy("_key", "_hour").agg(F.count(F.lit(1)).alias("_n"), F.sum("_cents").alias("_c"))
    between = Window.partitionBy("_key").orderBy("_hour").rangeBetween(1 - DAY_HOURS, -2)
    return totals.select(F.col("_key").alias("_k"), F.col("_hour").alias("_h"),
                         *[F.coalesce(F.sum(c).over(between), F.lit(0)).alias(f"{c}_between") for c in ("_n", "_c")])


def velocity_frames(tx: DataFrame, key: str = "card_id", ts: str = "timestamp",
                    event_id: str = "event_id", amount: str = "amount",
                    merchant: str = "merchant_id", country: str = "country_code") -> DataFrame:
    """All input columns plus the ten velocity columns, one row per input row.

    ``tx`` must hold one row per event id.
    """
    copies = _by_hour(tx, key, ts, event_id, amount, merchant, country)
    # A task sorts its rows in several orders, all held at once, so they go to more and smaller tasks than usual.
    tasks = TASKS_PER_PARTITION * int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = copies.repartition(tasks, "_key", "_hour")
    task = Window.partitionBy("_key", "_hour")

    for value in ("_merchant", "_country"):
        same = Window.partitionBy("_key", "_hour", value).orderBy("_ms", "_id")
        apart = lambda other: F.when(other.isNotNull() & (F.abs(F.col("_ms") - other) <= HOUR_MS), 0).otherwise(1)
        counted = F.when(F.col(value).isNotNull(), 1).otherwise(0)
        rows = rows.withColumns({f"{value}_in": counted * apart(F.lag("_ms").over(same)),
                                 f"{value}_out": counted * apart(F.lead("_ms").over(same))})
    # The largest amount from here to the end of the hour before.
    backwards = task.orderBy(F.desc("_ms"), F.desc("_id")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_rest", F.max(F.when(F.col("_ago") == 1, F.col("_cents"))).over(backwards))

    in_order = task.orderBy("_ms", "_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    peers = Window.partitionBy("_key", "_hour", "_ms").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    ins = ("_merchant_in", "_country_in")
    rows = rows.withColumns({
        "_next_rest": F.struct(F.lead("_rest").over(in_order).alias("cents")),
        "_first_rest": F.first("_rest").over(so_far),
        "_max_own": F.max(F.when(F.col("_ago") == 0, F.col("_cents"))).over(so_far),
        "_n_tie": F.count(F.lit(1)).over(peers), "_cents_tie": F.sum("_cents").over(peers),
        **{f"{c}_tie": F.sum(c).over(peers) for c in ins}})

    def before(width: int = 0):
        return task.orderBy("_ms").rangeBetween(Window.unboundedPreceding, -width - 1)

    def total(c: str, width: int = 0):
        return F.coalesce(F.sum(c).over(before(width)), F.lit(0))

    cols = {"_n": F.count(F.lit(1)).over(before()), "_sum": total("_cents"), **{f"{c}_sum": total(c) for c in ins},
            "_merchant_gone": total("_merchant_out", HOUR_MS), "_country_gone": total("_country_out", HOUR_MS),
            "_left": F.last("_next_rest").over(before(HOUR_MS)),
            "_sum_1h": total("_cents", HOUR_MS), "_sum_24h": total("_cents", DAY_MS)}
    for name, width in COUNT_WIDTHS.items():
        cols[f"_n_{name}"] = F.count(F.lit(1)).over(before(width))
    framed = rows.withColumns(cols).where("_ago = 0")
    hours = _hours_between(copies)
    framed = framed.join(hours, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_hour") == F.col("_h")))

    def money(cents):
        return (cents.cast("decimal(38,0)") / 100).cast("double")

    count = {n: F.col("_n") - F.col(f"_n_{n}") + F.col("_n_tie") for n in COUNT_WIDTHS}
    count["24h"] = count["24h"] + F.col("_n_between")
    sum_1h = F.col("_sum") - F.col("_sum_1h") + F.col("_cents_tie")
    earlier = F.when(F.col("_left").isNull(), F.col("_first_rest")).otherwise(F.col("_left.cents"))
    out = {f"tx_count_{n}": c.cast("long") for n, c in count.items()}
    out["amount_sum_1h"] = money(sum_1h)
    out["amount_avg_1h"] = mean_cents_2dp(sum_1h, out["tx_count_1h"])
    out["amount_max_1h"] = money(F.greatest("_max_own", earlier))
    out["amount_sum_24h"] = money(F.col("_sum") - F.col("_sum_24h") + F.col("_cents_tie") + F.col("_c_between"))
    for field, value in (("distinct_merchants_1h", "_merchant"), ("distinct_countries_1h", "_country")):
        out[field] = (F.col(f"{value}_in_sum") + F.col(f"{value}_in_tie") - F.col(f"{value}_gone")).cast("long")
    return framed.select("_row.*", *[out[f].alias(f) for f in VELOCITY_FIELDS])


def velocity_counts(tx: DataFrame, **kw) -> DataFrame:
    v = velocity_frames(tx, **kw)
    return v.select("event_id", "card_id", "timestamp",
                    "tx_count_1m", "tx_count_5m", "tx_count_1h", "tx_count_24h")


def velocity_amounts(tx: DataFrame, **kw) -> DataFrame:
    v = velocity_frames(tx, **kw)
    return v.select("event_id", "card_id", "timestamp",
                    "amount_sum_1h", "amount_avg_1h", "amount_max_1h", "amount_sum_24h")


def velocity_distinct(tx: DataFrame, **kw) -> DataFrame:
    v = velocity_frames(tx, **kw)
    return v.select("event_id", "card_id", "timestamp", "distinct_merchants_1h", "distinct_countries_1h")


def velocity_features(tx: DataFrame, **kw) -> DataFrame:
    """The ten transaction fields and the ten velocity fields."""
    from riskloom.sources.topic import TRANSACTION_COLUMNS
    v = velocity_frames(tx.select(*TRANSACTION_COLUMNS), **kw)
    return v.select(*TRANSACTION_COLUMNS, *VELOCITY_FIELDS)


def velocity_repairs(stored: DataFrame, true: DataFrame) -> DataFrame:
    """The true velocity of transactions whose stored values differ, and the names of those that do.

    Amounts compare in whole cents.  A late transaction changes the frames of
    later ones that arrived before it, so rows that came on time can differ too.
    """
    def value(side: str, name: str):
        c = F.col(f"{side}.{name}")
        return to_cents(c) if name.startswith("amount_") else c

    differs = [F.when(~value("s", n).eqNullSafe(value("t", n)), F.lit(n)) for n in sorted(VELOCITY_FIELDS)]
    return (true.alias("t").join(stored.select("event_id", *VELOCITY_FIELDS).alias("s"), "event_id")
            .select("event_id", "t.timestamp", "t.card_id", *[f"t.{n}" for n in VELOCITY_FIELDS],
                    F.array_compact(F.array(*differs)).alias("changed"))
            .where(F.size("changed") > 0))


def repaired(stored: DataFrame, repairs: DataFrame) -> DataFrame:
    """The stored rows, those with a repair carrying its values."""
    new = repairs.select("event_id", F.struct(*VELOCITY_FIELDS).alias("_new"))
    return stored.join(new, "event_id", "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in VELOCITY_FIELDS else F.col(c)
        for c in stored.columns])
