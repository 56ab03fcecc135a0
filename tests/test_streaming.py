"""Streaming jobs: equal to the batch result, and a restart adds nothing."""

import tempfile

from riskloom.plans import streams, transactions


def test_stream_velocity_equals_batch_and_restart_is_idempotent(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-velocity-")
    first = streams.stream_velocity(spark, sf0001, work=work)
    batch = transactions.velocity_features(spark, sf0001).select(*first.columns)
    assert first.count() == batch.count()
    assert first.exceptAll(batch).count() == 0
    again = streams.stream_velocity(spark, sf0001, work=work)
    assert again.count() == first.count()


def test_topic_reader_keeps_each_record_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-topic-")
    got = streams.read_transaction_topic(spark, sf0001, work=work)
    raw = spark.read.parquet(f"{sf0001}/txn_messages.parquet")
    assert got.count() == raw.dropDuplicates(["topic_partition", "msg_offset"]).count()
    assert streams.read_transaction_topic(spark, sf0001, work=work).count() == got.count()


def test_traffic_counters_and_alerts_equal_batch(spark, sf0001):
    from riskloom.plans import service
    for stream, batch in ((streams.stream_traffic_counters, service.traffic_counters),
                          (streams.stream_alerts, service.sustained_alerts)):
        s = stream(spark, sf0001, work=tempfile.mkdtemp(prefix="stream-log-"))
        b = batch(spark, sf0001).select(*s.columns)
        assert s.exceptAll(b).count() == b.exceptAll(s).count() == 0


def test_lagging_partitions_and_late_redeliveries(spark, sf0001, tmp_path):
    """The topic arrives in two increments: first half of its partitions, then the rest and the first records again."""
    raw = spark.read.parquet(f"{sf0001}/txn_messages.parquet")
    source, work = str(tmp_path / "txn_messages.parquet"), str(tmp_path)
    early = raw.where("topic_partition < 6")
    early.write.parquet(source)
    streams.read_transaction_topic(spark, str(tmp_path), work=f"{work}/topic")
    streams.stream_velocity(spark, str(tmp_path), work=f"{work}/velocity")
    again = early.orderBy("broker_ts").limit(50)
    again.unionByName(raw.where("topic_partition >= 6")).write.mode("append").parquet(source)
    records = streams.read_transaction_topic(spark, str(tmp_path), work=f"{work}/topic")
    assert records.count() == raw.dropDuplicates(["topic_partition", "msg_offset"]).count()
    frames = streams.stream_velocity(spark, str(tmp_path), work=f"{work}/velocity")
    batch = transactions.velocity_features(spark, sf0001)
    assert frames.count() == frames.select("event_id").distinct().count() == batch.count()
    both = frames.select("event_id", "tx_count_24h").join(batch.select("event_id", batch["tx_count_24h"].alias("n")), "event_id")
    assert both.where("tx_count_24h > n or tx_count_24h < 1").count() == 0


def test_joined_streams_equal_batch(spark, sf0001):
    from riskloom.plans import decisions
    s = streams.stream_label_join(spark, sf0001)
    b = decisions.attach_labels(spark, sf0001).select(*s.columns)
    assert s.exceptAll(b).count() == b.exceptAll(s).count() == 0
    shadow, plain = streams.stream_shadow_comparison(spark, sf0001), decisions.shadow_comparison(spark, sf0001)
    assert shadow.columns == plain.columns and shadow.count() == plain.count()


def test_a_batch_reads_only_the_dates_it_touches(spark, sf0001, tmp_path):
    """Ten days arrive one after another; the files read back belong to the day itself and the one before."""
    from datetime import date

    from pyspark.sql import functions as F

    from riskloom.streaming.runner import Written
    raw = spark.read.parquet(f"{sf0001}/txn_messages.parquet")
    source, work = str(tmp_path / "txn_messages.parquet"), str(tmp_path / "velocity")
    for day in range(1, 11):
        raw.where(F.to_date("broker_ts") == date(2025, 4, day)).coalesce(1).write.mode("append").parquet(source)
        frames = streams.stream_velocity(spark, str(tmp_path), work=work)
    assert frames.count() == frames.select("event_id").distinct().count() == transactions.parse_transactions(spark, str(tmp_path)).count()
    read = Written(spark, f"{work}/data", "event_date", 10).on([date(2025, 4, 8), date(2025, 4, 9), date(2030, 1, 1)])
    assert read.count() and {f.split("event_date=")[1][:10] for f in read.inputFiles()} <= {"1970-01-01", "2025-04-08", "2025-04-09"}


def test_a_stream_that_goes_on_until_it_is_stopped(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/txn_messages.parquet")
    for name in ("card_stats", "merchant_stats"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    source, root = str(tmp_path / "txn_messages.parquet"), str(tmp_path / "enriched")
    raw.where("topic_partition < 4").write.parquet(source)
    for more in ("topic_partition between 4 and 7", "topic_partition > 7"):  # the second after a restart
        query = streams.start_enriching(spark, str(tmp_path), root, every="1 second")
        query.processAllAvailable()
        raw.where(more).write.mode("append").parquet(source)
        query.processAllAvailable()
        query.stop()
    done = streams.stream_enrich_transactions(spark, str(tmp_path), work=root)
    whole = transactions.enrich_merchant(spark, sf0001)
    assert done.count() == done.select("event_id").distinct().count() == whole.count()
    same = done.select("event_id", "merchant_fraud_rate_30d", "merchant_avg_amount")
    assert same.exceptAll(whole.select(*same.columns)).count() == 0


def test_arrival_ordered_velocity_counts_each_row_itself_once(spark, data_dir, tmp_path):
    """Two increments, the second with the first records again; rows that arrive in order equal the batch result."""
    raw = spark.read.parquet(f"{data_dir}/sf0.001/txn_messages.parquet")
    source, work = str(tmp_path / "txn_messages.parquet"), str(tmp_path / "late")
    first = raw.where("broker_ts < timestamp '2025-04-12'")
    first.coalesce(1).write.parquet(source)
    streams.stream_velocity_late(spark, str(tmp_path), work=work)
    raw.where("broker_ts >= timestamp '2025-04-12'").unionByName(first.orderBy("broker_ts").limit(60)).coalesce(1).write.mode("append").parquet(source)
    late = streams.stream_velocity_late(spark, str(tmp_path), work=work)
    batch = transactions.velocity_features(spark, f"{data_dir}/sf0.001").select(*late.columns)
    assert late.count() == late.select("event_id").distinct().count() == batch.count()
    assert late.where("tx_count_1m < 1 or distinct_merchants_1h < 1 or amount_max_1h <= 0").count() == 0
    assert 0 < late.exceptAll(batch).count() < 0.2 * batch.count()


def test_a_date_goes_to_few_files_however_many_tasks_made_its_rows(spark, tmp_path):
    from riskloom.streaming.runner import read_table_stream, start_batches
    rows = spark.range(400).selectExpr("id", "date_add(date'2025-04-01', int(id % 5)) day")
    rows.write.parquet(f"{tmp_path}/rows")
    stream = read_table_stream(spark, f"{tmp_path}/rows")
    start_batches(stream, f"{tmp_path}/data", f"{tmp_path}/ckpt", lambda new, _: new.repartition(16), "day").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/data").count() == 400
    assert len(list((tmp_path / "data").glob("day=2025-*/batch=0/*.parquet"))) == 5
