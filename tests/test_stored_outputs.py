"""What jobs store beside their result: complete, and unchanged by a second run."""

import datetime as dt

import pytest

from riskloom.operators import online as ol
from riskloom.plans import decisions, service, transactions
from riskloom.sources import topic
from riskloom.sources.tables import read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_validation_keeps_valid_and_rejected_records(spark, sf0001, tmp_path):
    out = str(tmp_path / "validated")
    first = rows(transactions.validate_transactions(spark, sf0001, out))
    stored = spark.read.parquet(out)
    again = rows(transactions.validate_transactions(spark, sf0001, out))
    assert again == first and spark.read.parquet(out).count() == stored.count()
    rejected = stored.where("outcome = 'rejected'")
    assert rejected.count() > 0 and rejected.where("size(errors) = 0 or transaction is not null").count() == 0
    assert stored.where("outcome = 'valid' and transaction.card_id is null").count() == 0
    assert len(first) == read_table(spark, sf0001, "txn_messages").select("topic_partition", "msg_offset").distinct().count()


def test_stored_copies_of_a_record_count_once(spark, sf0001):
    records = topic.read_topic(spark, sf0001)
    doubled = records.unionByName(records)
    for job in (topic.validate_transactions, topic.parse_transactions, topic.redelivery_report):
        assert rows(job(doubled)) == rows(job(records))


@pytest.mark.parametrize("job", [decisions.archive_scored_events, transactions.materialize_online_features,
                                 service.decode_score_requests, decisions.shadow_promotion])
def test_a_second_run_adds_nothing(spark, sf001, tmp_path, job):
    out = str(tmp_path / "out")
    first = rows(job(spark, sf001, **{_folder_argument(job): out}))
    stored = spark.read.option("recursiveFileLookup", True).parquet(out).count()
    assert rows(job(spark, sf001, **{_folder_argument(job): out})) == first
    assert spark.read.option("recursiveFileLookup", True).parquet(out).count() == stored > 0


def _folder_argument(job):
    return next(n for n in job.__code__.co_varnames if n in ("path", "snapshot_root", "quarantine_path", "record_path"))


def test_bandit_goes_on_from_the_last_day_kept(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    ctx = ol.bandit_context(read_table(spark, sf001, "threshold_feedback"))
    whole = {r.event_id: r for r in ol.bandit_replay(ctx).collect()}
    middle = dt.date(2025, 4, 15)
    early = ol.bandit_replay(ctx.where(ctx.day <= middle), state_path=state).collect()
    late = ol.bandit_replay(ctx, state_path=state).collect()
    assert early and late and min(r.day for r in late) > middle
    assert len(early) + len(late) == len(whole)
    for r in early + late:
        assert r.selected_threshold == whole[r.event_id].selected_threshold
        assert abs(r.ucb - whole[r.event_id].ucb) < 1e-9
