"""Entity feature views: online snapshots, lookups and point-in-time joins.

A feature view is a table of versioned entity rows (key, values,
``event_timestamp`` when the values hold, ``created`` when written).  The
online snapshot keeps each entity's newest row inside its time-to-live; the
point-in-time join gives each transaction the row that was current at the
transaction's own time, so no later value can leak into training rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.tables import add_missing, open_table

DEFAULT_AS_OF = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
TTL_DAYS = 30

CARD_VALUES = ("risk_score", "avg_spend_30d", "typical_countries")
MERCHANT_VALUES = ("fraud_rate_30d", "avg_amount", "transaction_count_30d")


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.isoformat()).cast("timestamp")


def _newest(view: DataFrame, key: str, value_cols) -> DataFrame:
    """Per key the row newest by (event_timestamp, created), values unchanged.

    A grouped ``max_by`` pre-aggregates in every task, so a key with many rows
    never gathers in one place.  Identical rows tie and either is the same.
    """
    values = [*value_cols, "event_timestamp", "created"]
    return (view.groupBy(key)
            .agg(F.max_by(F.struct(*values), F.struct("event_timestamp", "created")).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in values]))


def latest_features(view: DataFrame, key: str, value_cols, as_of=DEFAULT_AS_OF,
                    ttl_days: int = TTL_DAYS) -> DataFrame:
    """Online snapshot at ``as_of``: rows with as_of - ttl < event_timestamp <= as_of, newest per key."""
    a = ts_lit(as_of)
    current = view.where((F.col("event_timestamp") <= a)
                         & (F.col("event_timestamp") > a - F.make_dt_interval(F.lit(ttl_days))))
    return _newest(current, key, value_cols)


def latest_card_features(card_stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_features(card_stats, "card_id", CARD_VALUES, as_of)


def latest_merchant_features(merchant_stats: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_features(merchant_stats, "merchant_id", MERCHANT_VALUES, as_of)


def split_countries(text: Column) -> Column:
    """Comma-separated country text as an array, untrimmed; null or empty text gives []."""
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<string>")) \
        .otherwise(F.split(text, ",", -1))


def enrich_card(tx: DataFrame, card_snapshot: DataFrame) -> DataFrame:
    """Left lookup of card risk, 30-day spend and typical countries; a miss gives 0.0 and []."""
    snap = card_snapshot.select(
        "card_id",
        F.col("risk_score").cast("double").alias("_risk"),
        F.col("avg_spend_30d").cast("double").alias("_spend"),
        F.col("typical_countries").alias("_countries"))
    joined = tx.join(snap, "card_id", "left")
    return joined.select(
        *tx.columns,
        F.coalesce("_risk", F.lit(0.0)).alias("card_risk_score"),
        F.coalesce("_spend", F.lit(0.0)).alias("card_avg_spend_30d"),
        split_countries(F.col("_countries")).alias("card_typical_countries"))


def enrich_merchant(tx: DataFrame, merchant_snapshot: DataFrame) -> DataFrame:
    """Left lookup of merchant 30-day fraud rate and average amount; a miss gives 0.0."""
    snap = merchant_snapshot.select(
        "merchant_id",
        F.col("fraud_rate_30d").cast("double").alias("_rate"),
        F.col("avg_amount").cast("double").alias("_avg"))
    joined = tx.join(snap, "merchant_id", "left")
    return joined.select(
        *tx.columns,
        F.coalesce("_rate", F.lit(0.0)).alias("merchant_fraud_rate_30d"),
        F.coalesce("_avg", F.lit(0.0)).alias("merchant_avg_amount"))


def point_in_time_join(left: DataFrame, view: DataFrame, key: str, value_cols,
                       left_time: str = "timestamp", ttl_days: int = TTL_DAYS,
                       bucket_days: int = 7, prefix: str = "") -> DataFrame:
    """As-of join: each left row gets the view row current at its time.

    Current means ``t - ttl <= event_timestamp <= t``; the newest event_timestamp
    wins, then the latest created.  Columns ``<prefix><value>`` are added (null
    when no row is current).

    Plan: both sides are cut into (key, time bucket) partitions so that one busy
    key spreads over many tasks.  Each bucket also receives, from each of the
    earlier buckets the time-to-live can reach, only that bucket's newest view
    row; a running ``last(..., ignorenulls)`` in time order then finds the
    current row without any range join.
    """
    bucket_us = bucket_days * 86_400_000_000
    hops = -(-ttl_days // bucket_days) + 1
    values = [*value_cols, "event_timestamp", "created"]

    def bucket_of(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(bucket_us)).cast("long")

    lrows = left.select(
        F.col(key).alias("_key"), bucket_of(F.col(left_time)).alias("_bucket"),
        F.unix_micros(left_time).alias("_t"), F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("_c"),
        F.lit(None).cast(view.select(F.struct(*values).alias("s")).schema["s"].dataType).alias("_feat"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"))
    vrows = view.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), bucket_of(F.col("event_timestamp")).alias("_bucket"),
        F.unix_micros("event_timestamp").alias("_t"), F.lit(0).alias("_kind"),
        F.unix_micros("created").alias("_c"), F.struct(*values).alias("_feat"))
    carried = (vrows.groupBy("_key", "_bucket")
               .agg(F.max_by("_feat", F.struct("_t", "_c")).alias("_feat"),
                    F.max(F.struct("_t", "_c")).alias("_tc"))
               .withColumn("_hop", F.explode(F.sequence(F.lit(1), F.lit(hops))))
               .select("_key", (F.col("_bucket") + F.col("_hop")).alias("_bucket"),
                       F.col("_tc._t").alias("_t"), F.lit(0).alias("_kind"),
                       F.col("_tc._c").alias("_c"), "_feat"))
    nulrow = F.lit(None).cast(lrows.schema["_row"].dataType)
    allrows = lrows.unionByName(vrows.withColumn("_row", nulrow)) \
        .unionByName(carried.withColumn("_row", nulrow))
    w = (Window.partitionBy("_key", "_bucket").orderBy("_t", "_kind", "_c")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = allrows.withColumn("_cur", F.last("_feat", ignorenulls=True).over(w)).where("_kind = 1")
    fresh = F.col("_cur.event_timestamp") >= F.timestamp_micros(F.col("_t")) - F.make_dt_interval(F.lit(ttl_days))
    cur = F.when(fresh, F.col("_cur"))
    return found.select("_row.*", *[cur[c].alias(f"{prefix}{c}") for c in values])


def point_in_time_features(tx: DataFrame, card_stats: DataFrame, merchant_stats: DataFrame) -> DataFrame:
    """Card and merchant values current at each transaction's time, as doubles (null when none)."""
    base = tx.select("event_id", "timestamp", "card_id", "merchant_id")
    with_card = point_in_time_join(base, card_stats, "card_id", CARD_VALUES, prefix="c_")
    with_both = point_in_time_join(with_card, merchant_stats, "merchant_id", MERCHANT_VALUES, prefix="m_")
    return with_both.select(
        "event_id",
        F.col("c_risk_score").cast("double").alias("card_risk_score"),
        F.col("c_avg_spend_30d").cast("double").alias("card_avg_spend_30d"),
        F.col("c_typical_countries").alias("card_typical_countries"),
        F.col("m_fraud_rate_30d").cast("double").alias("merchant_fraud_rate_30d"),
        F.col("m_avg_amount").cast("double").alias("merchant_avg_amount"))


def materialize_incremental(previous: DataFrame | None, view: DataFrame, key: str, value_cols,
                            start, end) -> DataFrame:
    """Fold view rows with start < event_timestamp <= end into the previous snapshot.

    ``previous`` is the snapshot as of ``start`` (per key the newest row with
    event_timestamp <= start); when absent it is derived from the view.  The
    result keeps per key the newest of its previous row and its new rows, with
    no expiry (time-to-live applies when the snapshot is read).
    """
    s, e = ts_lit(start), ts_lit(end)
    cols = [key, *value_cols, "event_timestamp", "created"]
    if previous is None:
        previous = _newest(view.where(F.col("event_timestamp") <= s), key, value_cols)
    new_rows = view.where((F.col("event_timestamp") > s) & (F.col("event_timestamp") <= e)).select(*cols)
    return _newest(previous.select(*cols).unionByName(new_rows), key, value_cols).select(*cols)


def fold_into_snapshots(view: DataFrame, root: str, name: str, key: str, value_cols, start, end) -> DataFrame:
    """Store the snapshot of ``name`` as of ``end`` as a new version under ``root``, and return it.

    It starts from the newest complete version up to ``end`` and reads only the view's
    rows since then; without one, from the view's own rows up to ``start``.  A version
    is complete once it is listed in the table of versions.  An interval that was
    folded before is only read, and earlier versions stay readable.
    """
    spark, path = view.sparkSession, f"{root}/{name}"
    cols = [key, *value_cols, "event_timestamp", "created"]
    version = str(end).replace(":", "").replace("-", "").replace(" ", "T")
    listed = open_table(spark, f"{root}/versions", StructType.fromDDL("name string, version string, as_of string"))
    last = (listed.where((F.col("name") == name) & (F.col("as_of").cast("timestamp") <= ts_lit(end)))
            .orderBy(F.col("as_of").cast("timestamp").desc()).first())

    def stored(v: str) -> DataFrame:
        schema = view.select(*cols, F.lit("").alias("version")).schema
        return spark.read.schema(schema).parquet(path).where(F.col("version") == v).select(*cols)

    if last is None or last["version"] != version:
        previous, since = (stored(last["version"]), last["as_of"]) if last else (None, start)
        snapshot = materialize_incremental(previous, view, key, value_cols, since, end)
        add_missing(snapshot.withColumn("version", F.lit(version)), path, ["version", key], ("version",))
        spark.createDataFrame([(name, version, str(end))], listed.schema).write.mode("append").parquet(f"{root}/versions")
    return stored(version)
