"""The fraud model: early stopping, and new data giving a new model."""

from riskloom.operators import training


def test_patience_ends_after_the_last_new_lowest_loss():
    losses = [5.0, 4.0, 4.5, 4.0, 3.0, 3.5, 3.5, 3.5, 1.0]
    assert training.rounds_until_patience_ends(losses, 3) == (5, 8)
    assert training.rounds_until_patience_ends(losses[:7], 3) == (5, 7)


def test_an_archived_score_at_the_threshold_keeps_its_flag(spark):
    from riskloom.operators.scored import rethreshold_decisions
    rows = spark.createDataFrame([("a", 0.5, False), ("b", 0.5, True), ("c", 0.6, True)], "event_id string, fraud_score double, "
                                 "is_fraud boolean").selectExpr("*", "now() scored_at", "'v' model_version", "1.0 inference_latency_ms")
    flags = lambda t: [r.is_fraud for r in rethreshold_decisions(rows, t).orderBy("event_id").collect()]
    assert flags(0.5) == [False, True, True] and flags(0.55) == [False, False, True]


def test_the_model_keeps_the_rounds_up_to_the_lowest_loss(spark):
    from pyspark.sql import functions as F
    from riskloom.functions.constants import FEATURE_NAMES
    rows = spark.range(600).select((F.col("id") % 10 < 2).cast("int").alias("is_fraud"), "id", *[
        (F.col("id") % 10 + F.rand(i) * 9).alias(n) for i, n in enumerate(FEATURE_NAMES)])
    model, losses, kept = training.fit_with_patience(rows.where("id < 400"), rows.where("id >= 400"), patience=2, most=8)
    assert model.getNumTrees == kept == losses.index(min(losses)) + 1
    p = training.predict(model, rows.where("id >= 400"), ["is_fraud"])
    loss = p.agg(F.avg(-F.log(F.when(F.col("is_fraud") == 1, F.col("p")).otherwise(1 - F.col("p"))))).first()[0]
    assert abs(loss - min(losses)) < 1e-9
    model.write().save(f"{spark.conf.get('spark.checkpoint.dir')}/first-rounds")
