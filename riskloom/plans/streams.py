"""Streaming jobs.  Each runs to completion over the input present at start (available-now
trigger) into a checkpointed sink and returns the sink read back; run again with the same
folder it resumes from its checkpoint and adds nothing already written."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.constants import VELOCITY_FIELDS
from riskloom.operators import drift as dr
from riskloom.operators import feature_store as fs
from riskloom.operators import labels as lb
from riskloom.operators import scored as sc
from riskloom.operators import telemetry as tm
from riskloom.operators.velocity import repaired, velocity_features, velocity_frames, velocity_repairs
from riskloom.session import checkpointed, job_dir
from riskloom.sources import topic
from riskloom.sources.tables import open_table, read_table, table_path
from riskloom.streaming.runner import Written, read_table_stream, run_in_batches, run_to_sink, start_batches
from riskloom.streaming.velocity import delivered_frames


def _dirs(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    root = work or job_dir(spark, name)
    return f"{root}/data", f"{root}/_checkpoint"


def _unwritten(rows: DataFrame, before: DataFrame | None, key: list[str]) -> DataFrame:
    return rows if before is None else rows.join(before.select(*key), key, "left_anti")


def _dates(rows: DataFrame, column: str) -> list[date]:
    """The few dates that a batch holds."""
    return [r[0] for r in rows.select(column).distinct().collect()]


def read_transaction_topic(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The topic from its earliest offset as string records, identical stored copies once.

    Copies share their broker time, so each batch is compared with what was
    written for its days only.
    """
    def fresh(rows: DataFrame, before: Written) -> DataFrame:
        dated = topic.dedupe_records(rows).withColumn("broker_date", F.to_date("broker_ts"))
        return _unwritten(dated, before.on(_dates(dated, "broker_date")), ["broker_date", "topic_partition", "msg_offset"])

    data, ckpt = _dirs(spark, "topic", work)
    stream = read_table_stream(spark, table_path(base, "txn_messages"))
    start_batches(stream, data, ckpt, fresh, "broker_date").awaitTermination()
    return spark.read.parquet(data).select(*topic.TOPIC_COLUMNS)


def start_velocity(spark: SparkSession, base: str, root: str,
                   finish: Callable[[DataFrame], DataFrame] = lambda frames: frames, every: str | None = None) -> StreamingQuery:
    """Write transactions with their velocity to ``root``/data as they arrive, and rejected records to ``root``/quarantine.

    A batch's new transactions are framed together with those that were written
    before for their dates and the day before each; no other date is read.  A
    redelivery repeats its payload, so it is looked for on its event date.  With
    ``every`` the query goes on at that interval until it is stopped.
    """
    def frames(rows: DataFrame, before: Written) -> DataFrame:
        parsed = checkpointed(topic.parse_transactions(rows).select(*topic.TRANSACTION_COLUMNS, F.to_date("timestamp").alias("event_date")))
        dates = _dates(parsed, "event_date")
        past = before.on([d - timedelta(days=ago) for d in dates for ago in (0, 1)])
        new = _unwritten(parsed, past, ["event_date", "event_id"]).withColumn("_new", F.lit(True))
        if past is None:
            return finish(velocity_frames(new).drop("_new"))
        cards = new.select("card_id").distinct()
        context = past.join(cards, "card_id", "left_semi").select(*topic.TRANSACTION_COLUMNS, "event_date", F.lit(False).alias("_new"))
        return finish(velocity_frames(new.unionByName(context)).where("_new").drop("_new"))

    def reject(rows: DataFrame, number: int) -> None:
        _, rejected = topic.split_valid(rows)
        topic.dedupe_records(rejected).write.mode("overwrite").parquet(f"{root}/quarantine/batch={number}")

    stream = read_table_stream(spark, table_path(base, "txn_messages"))
    return start_batches(stream, f"{root}/data", f"{root}/_checkpoint", frames, "event_date", reject, every)


VELOCITY_OUT = ("event_id", "timestamp", "card_id", "tx_count_1m", "tx_count_5m", "tx_count_1h", "tx_count_24h",
                "amount_sum_1h", "amount_avg_1h", "amount_max_1h", "amount_sum_24h", "distinct_merchants_1h",
                "distinct_countries_1h")


def stream_velocity(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per-card velocity over the topic stream, one row per transaction, written once."""
    root = work or job_dir(spark, "velocity")
    start_velocity(spark, base, root).awaitTermination()
    return spark.read.parquet(f"{root}/data").select(*VELOCITY_OUT)


def stream_velocity_late(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Velocity as an arrival-ordered system sees it: late rows are kept, and each transaction is written once.

    What earlier batches wrote was delivered before.  A batch reads the dates of its
    own transactions and the day before each, and of later dates only the cards' newest times.
    """
    stored = ("event_id", "timestamp", "card_id", "merchant_id", "country_code", "amount", "event_date")

    def frames(rows: DataFrame, before: Written) -> DataFrame:
        parsed = topic.parsed_records(rows).withColumn("event_date", F.to_date("timestamp"))
        parsed = checkpointed(topic.first_deliveries(parsed))
        dates = _dates(parsed, "event_date")
        past = before.on([d - timedelta(days=ago) for d in dates for ago in (0, 1)])
        new = _unwritten(parsed, past, ["event_date", "event_id"])
        newest = None
        if past is not None and dates:
            newest = before.since(min(dates)).groupBy("card_id").agg(F.max("timestamp").alias("timestamp"))
        found = delivered_frames(new, past, newest).drop("timestamp", "card_id")
        return new.select(*stored).join(found, "event_id")

    data, ckpt = _dirs(spark, "velocity-late", work)
    stream = read_table_stream(spark, table_path(base, "txn_messages"))
    start_batches(stream, data, ckpt, frames, "event_date").awaitTermination()
    return spark.read.parquet(data).select(*VELOCITY_OUT)


ENRICHED = (*topic.TRANSACTION_COLUMNS, "tx_count_1m", "tx_count_5m", "tx_count_1h", "tx_count_24h",
            "amount_sum_1h", "amount_avg_1h", "amount_max_1h", "amount_sum_24h", "distinct_merchants_1h",
            "distinct_countries_1h", "card_risk_score", "merchant_fraud_rate_30d", "merchant_avg_amount",
            "card_avg_spend_30d", "card_typical_countries")


def start_enriching(spark: SparkSession, base: str, root: str, snapshot_at=fs.DEFAULT_AS_OF,
                    every: str | None = "10 seconds") -> StreamingQuery:
    """Keep writing the topic's transactions, with velocity and looked-up values, to ``root``/data until stopped."""
    cards = fs.latest_card_features(read_table(spark, base, "card_stats"), snapshot_at)
    merchants = fs.latest_merchant_features(read_table(spark, base, "merchant_stats"), snapshot_at)

    def enrich(frames: DataFrame) -> DataFrame:
        return fs.enrich_merchant(fs.enrich_card(frames, cards), merchants).select(*ENRICHED, "event_date")

    return start_velocity(spark, base, root, enrich, every)


def stream_enrich_transactions(spark: SparkSession, base: str, snapshot_at=fs.DEFAULT_AS_OF,
                               work: str | None = None) -> DataFrame:
    """Topic stream with velocity and the card and merchant snapshots' values, exactly once.

    Reads the input present at its start; ``start_enriching`` goes on.  Rejected
    records go to a quarantine beside the result.
    """
    root = work or job_dir(spark, "enrich")
    start_enriching(spark, base, root, snapshot_at, every=None).awaitTermination()
    return spark.read.parquet(f"{root}/data").select(*ENRICHED)


def stream_score_transactions(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Enriched stream -> 21 features -> model score and decision -> scored sink."""
    from riskloom.functions.columns import round_half_up
    from riskloom.functions.constants import FEATURE_NAMES
    from riskloom.operators import training as tr
    from riskloom.operators.requests import category_code, pos_code, ratio_to
    from riskloom.plans.models import MODEL_NAME, trained_model
    root = work or job_dir(spark, "score")
    stream_enrich_transactions(spark, base, work=f"{root}/enriched")
    enriched = read_table_stream(spark, f"{root}/enriched/data")
    cols = {"amount": F.col("amount"), "hour_of_day": F.hour("timestamp"), "day_of_week": F.weekday("timestamp"),
            "merchant_category_encoded": category_code(F.col("merchant_category")),
            "pos_type_encoded": pos_code(F.col("pos_type")),
            **{n: F.col(n) for n in FEATURE_NAMES[5:19]},
            "amount_vs_avg_ratio": ratio_to(F.col("amount"), F.col("card_avg_spend_30d")),
            "amount_vs_merchant_ratio": ratio_to(F.col("amount"), F.col("merchant_avg_amount"))}
    feats = enriched.select("event_id", "timestamp", "card_id", *[cols[n].cast("double").alias(n)
                                                                   for n in FEATURE_NAMES])
    p = tr.predict(trained_model(spark, base), feats, ["event_id", "timestamp", "card_id"])
    scored = p.select("event_id", "timestamp", "card_id", round_half_up(F.col("p"), 6).alias("fraud_score"),
                      (F.col("p") >= 0.5).alias("is_fraud"), F.lit(MODEL_NAME).alias("model_version"),
                      F.lit(0.0).alias("inference_latency_ms"), F.lit(None).cast("double").alias("online_model_score"),
                      F.lit(None).cast("double").alias("ensemble_score"))
    run_to_sink(scored, f"{root}/data", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/data")


def stream_traffic_counters(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per-minute request counters over the request log stream.

    Each batch writes its own counts, and a minute's counts are the sum of them.
    """
    data, ckpt = _dirs(spark, "traffic", work)
    stream = read_table_stream(spark, table_path(base, "score_requests"))
    counts = run_in_batches(stream, data, ckpt, tm.traffic_counters)
    return counts.groupBy("window_start", "outcome", "path").agg(F.sum("requests").alias("requests"))


def stream_alerts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Alert runs from per-minute histogram buckets and error counts that each batch adds to."""
    def minutes(log: DataFrame) -> DataFrame:
        # A request on the full minute still belongs to the minute that ends there.
        ended = F.date_trunc("minute", F.col("received_at") - F.expr("INTERVAL 1 MICROSECOND"))
        timed = log.select(ended.alias("minute_start"), tm.bucket_index(tm.score_time(log)).alias("b"),
                           tm.score_time(log).isNotNull().alias("scored"), "status_code")
        return timed.groupBy("minute_start").agg(
            *[F.count_if(F.col("scored") & (F.col("b") == i)).alias(f"b{i}") for i in range(20)],
            F.count_if(F.col("status_code") == 200).alias("ok"), F.count_if(F.col("status_code") == 500).alias("errors"))

    data, ckpt = _dirs(spark, "alerts", work)
    stream = read_table_stream(spark, table_path(base, "score_requests"))
    return alerts_from_minutes(run_in_batches(stream, data, ckpt, minutes).drop("batch"))


def alerts_from_minutes(m: DataFrame) -> DataFrame:
    """Rolling five-minute p95 and error rate from closed per-minute counters, then alert runs."""
    from riskloom.functions.constants import LATENCY_BOUNDS_MS
    # A minute of requests counts toward evaluations at its end and the four minutes after.
    ends = m.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(5)), lambda k: F.col("minute_start")
                                          + F.make_dt_interval(F.lit(0), F.lit(0), k))).alias("minute"), "*")
    agg = ends.groupBy("minute").agg(*[F.sum(f"b{i}").alias(f"b{i}") for i in range(20)],
                                     F.sum("ok").alias("ok"), F.sum("errors").alias("errors"))
    nb = len(LATENCY_BOUNDS_MS) + 1
    counts = F.array(*[F.col(f"b{i}") for i in range(nb)])
    cum = F.transform(F.sequence(F.lit(1), F.lit(nb)),
                      lambda k: F.aggregate(F.slice(counts, 1, k), F.lit(0).cast("long"), lambda a, x: a + x))
    staged = agg.select("minute", cum.alias("cum"), "ok", "errors")
    n = F.col("cum")[nb - 1]
    rank = F.lit(0.95) * n
    idx = F.array_position(F.transform("cum", lambda c: c >= rank), True)
    lows = F.array(F.lit(0.0), *[F.lit(float(b)) for b in LATENCY_BOUNDS_MS])
    ups = F.array(*[F.lit(float(b)) for b in LATENCY_BOUNDS_MS], F.lit(float("inf")))
    c_i = F.element_at("cum", idx.cast("int"))
    c_prev = F.when(idx > 1, F.element_at("cum", (idx - 1).cast("int"))).otherwise(F.lit(0))
    lo, up = F.element_at(lows, idx.cast("int")), F.element_at(ups, idx.cast("int"))
    val = F.when(idx == nb, F.lit(float(LATENCY_BOUNDS_MS[-1]))).otherwise(lo + (up - lo) * (rank - c_prev) / (c_i - c_prev))
    p95 = staged.where(n > 0).select("minute", val.alias("p95_ms"))
    counted = F.col("ok") + F.col("errors")
    err = staged.where(counted > 0).select("minute", (F.col("errors") / counted).alias("error_rate"))
    return tm.sustained_alerts(p95, err)


def stream_drift_by_window(spark: SparkSession, base: str, work: str | None = None, baseline=(dr.BASE_START, dr.BASE_END),
                           current=(dr.CUR_START, dr.CUR_END), lateness_minutes: int = 60) -> DataFrame:
    """Drift of each hour of scored traffic, every 15 minutes, against the baseline.

    A window is written once, to the folder ``windows``, when the newest event is ``lateness_minutes``
    past its end; what comes later for it no longer counts.  The result also has the
    windows that are still open when the input ends, as they stand.
    """
    root = work or job_dir(spark, "drift-windows")
    reference = checkpointed(lb.first_scorings(dr.in_period(read_table(spark, base, "scored_events"), *baseline)))
    time = F.unix_micros("timestamp")

    def new_events(rows: DataFrame, before: Written) -> DataFrame:
        dated = lb.first_scorings(dr.in_period(rows, *current)).withColumn("event_date", F.to_date("timestamp"))
        return _unwritten(dated, before.on(_dates(dated, "event_date")), ["event_date", "event_id"])

    def closed_before(number: int) -> int:
        """The time up to which windows were closed when batch ``number`` began."""
        newest = spark.read.parquet(f"{root}/data").where(F.col("batch") < number).agg(F.max(time)).first()[0]
        return (newest or 0) - lateness_minutes * 60_000_000

    def ending(after: int, upto: int | None = None) -> DataFrame:
        rows = spark.read.parquet(f"{root}/data").where(time >= after - 3_600_000_000)
        end = F.unix_micros("window_end")
        return dr.drift_by_window(reference, rows).where((end > after) & (end <= upto if upto is not None else F.lit(True)))

    def close(_: DataFrame, number: int) -> None:
        ending(closed_before(number), closed_before(number + 1)).write.mode("overwrite").parquet(f"{root}/windows/batch={number}")

    stream = read_table_stream(spark, table_path(base, "scored_events"))
    query = start_batches(stream, f"{root}/data", f"{root}/_checkpoint", new_events, "event_date", close)
    query.awaitTermination()
    written = spark.read.parquet(f"{root}/windows").drop("batch")
    return written.unionByName(ending(closed_before(1 << 40)))


def _landed(spark: SparkSession, base: str, root: str, table: str) -> DataFrame:
    """A table's rows as its stream brought them so far."""
    stream = read_table_stream(spark, table_path(base, table))
    return run_in_batches(stream, f"{root}/{table}", f"{root}/_checkpoint_{table}", lambda rows: rows).drop("batch")


def stream_shadow_comparison(spark: SparkSession, base: str, work: str | None = None,
                             max_delay_minutes: int = 10) -> DataFrame:
    """Shadow results beside primary scores as both arrive, one row per shadowed event.

    An event's earliest shadow result pairs with its earliest scoring if it came at
    most ``max_delay_minutes`` later.  Both streams are kept, so neither has to wait.
    """
    root = work or job_dir(spark, "shadow")
    first = lb.first_scorings(_landed(spark, base, root, "scored_events"))
    compared = sc.shadow_comparison(_landed(spark, base, root, "shadow_results"), first)
    timed = compared.join(first.select("event_id", "scored_at"), "event_id", "left")
    timely = F.col("shadow_at") <= F.col("scored_at") + F.expr(f"INTERVAL {max_delay_minutes} MINUTES")
    primary = ("model_version", "fraud_score", "is_fraud", "score_diff", "disagree")
    return timed.select(*[F.when(timely, F.col(c)).alias(c) if c in primary else F.col(c) for c in compared.columns])


def stream_label_join(spark: SparkSession, base: str, max_delay_days: int = 90, work: str | None = None) -> DataFrame:
    """Outcomes attached to scored events as both arrive, one row per event."""
    root = work or job_dir(spark, "labels")
    return lb.attach_labels(lb.first_scorings(_landed(spark, base, root, "scored_events")),
                            _landed(spark, base, root, "fraud_labels"), max_delay_days)


def corrected_velocity(spark: SparkSession, root: str) -> DataFrame:
    """The velocity table that ``stream_velocity_late`` keeps at ``root``, with the latest repair of each row."""
    stored = spark.read.parquet(f"{root}/data").select(*VELOCITY_OUT)
    kept = open_table(spark, f"{root}/repairs", stored.select("event_id", *VELOCITY_FIELDS, F.current_timestamp().alias("repaired_at")).schema)
    latest = kept.groupBy("event_id").agg(F.max_by(F.struct(*VELOCITY_FIELDS), "repaired_at").alias("r")).select("event_id", "r.*")
    return repaired(stored, latest)


def repair_streamed_velocity(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Correct the streamed velocity values that late transactions left wrong; returns the corrected rows.

    ``root`` is the folder of ``stream_velocity_late``, which first reads what is new in the
    topic.  Only rows that change are written, to the table's own repairs, which
    ``corrected_velocity`` applies.  A second run finds nothing to repair.
    """
    root = root or job_dir(spark, "velocity-late")
    stream_velocity_late(spark, base, work=root)
    repairs = checkpointed(velocity_repairs(corrected_velocity(spark, root), velocity_features(topic.load_transactions(spark, base))))
    (repairs.select("event_id", *VELOCITY_FIELDS, F.current_timestamp().alias("repaired_at"))
     .write.mode("append").parquet(f"{root}/repairs"))
    return repairs
