"""Training, cross-validation, scoring and registration jobs for the boosted-tree fraud model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import round_half_up
from riskloom.operators import evaluation as ev
from riskloom.operators import investigation
from riskloom.operators import labels as lb
from riskloom.operators import requests as rq
from riskloom.operators import scored as sc
from riskloom.operators import training as tr
from riskloom.plans.service import quarantine
from riskloom.plans.transactions import transactions
from riskloom.session import checkpointed, job_dir
from riskloom.sources.tables import add_missing, read_table

MODEL_NAME = "gbt-fraud"


def features(spark: SparkSession, base: str, wanted: DataFrame | None = None) -> DataFrame:
    return tr.transaction_features(transactions(spark, base), read_table(spark, base, "card_stats"),
                                   read_table(spark, base, "merchant_stats"), wanted)


def build_training_set(spark: SparkSession, base: str, known: DataFrame | None = None) -> DataFrame:
    """Labelled training rows, from the ``known`` features of all transactions if these are at hand."""
    final = lb.final_labels(read_table(spark, base, "fraud_labels"))
    return tr.training_set(features(spark, base, final) if known is None else known, final)


def _stored_training_set(spark: SparkSession, base: str, known: DataFrame | None = None) -> DataFrame:
    """The training rows, built once for the several passes that splits make over them."""
    return checkpointed(build_training_set(spark, base, known))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    return tr.class_balance(build_training_set(spark, base))


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    return tr.holdout_split(_stored_training_set(spark, base))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return tr.stratified_split(_stored_training_set(spark, base))


def cv_folds(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    return tr.cv_folds(_stored_training_set(spark, base), k)


def cross_validate(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    train = _stored_training_set(spark, base)
    return tr.cross_validate(train, tr.cv_folds(train, k), k)


def _split_rows(spark: SparkSession, base: str, known: DataFrame | None = None) -> DataFrame:
    train = _stored_training_set(spark, base, known)
    return train.join(tr.holdout_split(train), "event_id")


def _fitted(spark: SparkSession, base: str, known: DataFrame | None = None):
    """(model, validation losses, rounds kept, split rows) for the table's training rows.

    A new model is saved in the shared folder, with its validation metrics beside it.
    """
    rows = checkpointed(_split_rows(spark, base, known))
    digest = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()

    def fit():
        held = rows.where(F.col("split") == "validation")
        model, losses, kept = tr.fit_with_patience(rows.where(F.col("split") == "train"), held)
        folder = job_dir(spark, MODEL_NAME)
        model.write().save(f"{folder}/model")
        scored = tr.predict(model, held, ["event_id", "is_fraud"]).select(
            F.lit(MODEL_NAME).alias("model_version"), F.col("p").alias("fraud_score"), F.col("is_fraud").alias("label"))
        table = ev.score_table(scored)
        (ev.threshold_metrics(scored, (0.5,)).join(ev.roc_auc_from_table(table).drop("n_pos", "n_neg"), "model_version", "left")
         .join(ev.average_precision_from_table(table), "model_version", "left").write.parquet(f"{folder}/metrics"))
        return model, losses, kept

    return *tr.ModelCache.get(tuple(digest), fit), rows


def trained_model(spark: SparkSession, base: str, known: DataFrame | None = None):
    """The model fitted on the time-ordered train split, stopping early on the validation split."""
    return _fitted(spark, base, known)[0]


def train_classifier_patience(spark: SparkSession, base: str) -> DataFrame:
    """The validation loss after each round of training, and which rounds the model keeps."""
    _, losses, kept, _ = _fitted(spark, base)
    return spark.createDataFrame([(i + 1, float(loss), i < kept) for i, loss in enumerate(losses)],
                                 "round int, val_logloss double, kept boolean")


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Validation rows scored by the model trained on the train split."""
    model, _, _, rows = _fitted(spark, base)
    val = rows.where(F.col("split") == "validation")
    return tr.predict(model, val, ["event_id", "is_fraud"]).select(
        "event_id", "is_fraud", F.col("p").alias("fraud_score"))


def feature_importance(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return tr.feature_importance(trained_model(spark, base), spark, k)


def score_transactions(spark: SparkSession, base: str, version: str = MODEL_NAME) -> DataFrame:
    """Every transaction scored by the trained model and decided at 0.5."""
    every = checkpointed(features(spark, base))
    p = tr.predict(trained_model(spark, base, every), every, ["event_id"])
    return p.select("event_id", round_half_up(F.col("p"), 6).alias("fraud_score"),
                    (F.col("p") >= 0.5).alias("is_fraud"), F.lit(version).alias("model_version"))


def batch_score_requests(spark: SparkSession, base: str, version: str = MODEL_NAME,
                         quarantine_path: str | None = None) -> DataFrame:
    """Score valid scoring requests as the service would; bad bodies go to the quarantine."""
    log = read_table(spark, base, "score_requests")
    decoded = rq.decode_requests(log)
    quarantine(decoded, log, quarantine_path)
    feats = rq.request_feature_vectors(decoded, keep=["event_id"])
    p = tr.predict(trained_model(spark, base), feats, ["request_id", "event_id"])
    return p.select("request_id", "event_id", round_half_up(F.col("p"), 6).alias("fraud_score"),
                    (F.col("p") >= 0.5).alias("is_fraud"), F.lit(version).alias("model_version"))


def shadow_scoring(spark: SparkSession, base: str, rate: float = 0.25, salt: str = "shadow",
                   sink: str | None = None) -> DataFrame:
    """A reproducible sample of traffic scored by the candidate beside the unchanged primary score.

    New events are added to the table at ``sink``, or to a new one.
    """
    scored = read_table(spark, base, "scored_events")
    first = lb.first_scorings(scored)
    sample = sc.sample_traffic(scored, rate, salt).select("event_id")
    rows = first.join(sample, "event_id")
    shadow = tr.score_features_array(trained_model(spark, base), rows, "features", ["event_id"])
    out = rows.select("event_id", "fraud_score", "is_fraud", "model_version").join(shadow, "event_id", "left")
    out = out.select("event_id", "fraud_score", "is_fraud", "model_version", F.col("p").alias("shadow_score"),
                     (F.col("p") >= 0.5).alias("shadow_is_fraud"))
    return add_missing(out, sink or job_dir(spark, "shadow-scores"), ["event_id"])


def retrain_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build rows, cross-validate, train, evaluate and gate a candidate; register it as staging.

    Under ``out_dir`` (a new folder if not given) the importance, ROC and PR tables
    are written as CSV with headers, the model is saved and the registry gets its row.
    """
    version = tr.new_version()
    model, _, _, rows = _fitted(spark, base)
    val = tr.predict(model, rows.where(F.col("split") == "validation"), ["event_id", "is_fraud"])
    ev_rows = val.select(F.lit(version).alias("model_version"), F.col("p").alias("fraud_score"),
                         F.col("is_fraud").alias("label"))
    t = ev.score_table(ev_rows)
    auc = ev.roc_auc_from_table(t)
    ap = ev.average_precision_from_table(t)
    thr = ev.threshold_metrics(ev_rows, (0.5,)).select("model_version", F.col("precision").alias("val_precision"),
                                                       F.col("recall").alias("val_recall"))
    train = rows.drop("split")
    cv = tr.cross_validate(train, tr.cv_folds(train)).select("mean_auc")
    sizes = rows.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                               F.count_if(F.col("split") == "validation").alias("n_validation"))
    one = sizes.withColumn("model_version", F.lit(version))
    report = (one.join(auc, "model_version", "left").join(ap, "model_version", "left")
              .join(thr, "model_version", "left").join(cv.withColumn("model_version", F.lit(version)),
                                                       "model_version", "left")
              .select(F.col("model_version").alias("version"), "n_train", "n_validation",
                      F.col("auc").alias("val_auc"), F.col("ap").alias("val_ap"), "val_precision", "val_recall",
                      F.col("mean_auc").alias("cv_mean_auc"),
                      (F.coalesce(F.col("auc") >= 0.97, F.lit(False)) & F.coalesce(F.col("ap") >= 0.80, F.lit(False)))
                      .alias("passed")))
    root = out_dir or job_dir(spark, "retraining")
    tr.feature_importance(model, spark, len(tr.FEATURE_NAMES)).coalesce(1).write \
        .option("header", True).csv(f"{root}/{version}/feature_importance")
    ev.roc_curve(ev_rows).coalesce(1).write.option("header", True) \
        .csv(f"{root}/{version}/roc_curve")
    ev.pr_curve(ev_rows).coalesce(1).write.option("header", True) \
        .csv(f"{root}/{version}/pr_curve")
    model.write().save(f"{root}/{version}/model")
    report.write.parquet(f"{root}/{version}/report")
    report.select("version", F.lit("staging").alias("alias"),
                  F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).cast("timestamp").alias("registered_at"),
                  "val_auc", "val_precision", "val_recall",
                  F.lit(f"{root}/{version}/model").alias("model_uri")) \
        .write.mode("append").parquet(f"{root}/registry")
    return spark.read.parquet(f"{root}/{version}/report")


def riskiest_transactions(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """Which transactions look riskiest given each card's recent activity: velocity frames,
    point-in-time card and merchant values, a fixed-coefficient score, top k by score then id."""
    from riskloom.operators.scoring import riskiest
    return riskiest(features(spark, base), k)


def feature_skew_report(spark: SparkSession, base: str, tolerance: float = 1e-4) -> DataFrame:
    """Each feature as served at scoring against the same feature recomputed from history."""
    served = lb.first_scorings(read_table(spark, base, "scored_events"))
    return investigation.feature_skew(served, features(spark, base), tolerance)
