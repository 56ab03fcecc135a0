"""Training rows, splits and the boosted-tree fraud model.

Training rows are built by the same operators that serve features (velocity
frames and point-in-time lookups), so a model never sees a value that was not
known at the transaction's own time.  Splits rank rows in a global order with
``running_sums``, which keeps the ranking distributed.  The model is boosted
trees with the fraud settings (logistic loss, depth 6, step 0.05, row and
feature sampling 0.8, least child weight 5, positive weight 49, seed 42).
"""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import round_half_up
from riskloom.functions.constants import FEATURE_NAMES, SCALE_POS_WEIGHT
from riskloom.functions.ordered import running_sums
from riskloom.operators import evaluation as ev
from riskloom.operators.boosting import as_mllib_model, fit_trees
from riskloom.operators.feature_store import CARD_VALUES, MERCHANT_VALUES, point_in_time_join
from riskloom.operators.requests import category_code, pos_code, ratio_to
from riskloom.operators.velocity import velocity_features
from riskloom.session import checkpointed

FULL_ROUNDS, PATIENCE = 300, 20
CV_ROUNDS = 100


def transaction_features(tx: DataFrame, card_stats: DataFrame, merchant_stats: DataFrame,
                         wanted: DataFrame | None = None) -> DataFrame:
    """event_id, timestamp, card_id and the 21 features of every transaction, as known at its time.

    With ``wanted``, only transactions whose event_id is there get a row; the others still count in velocity.
    """
    v = velocity_features(tx)
    if wanted is not None:
        v = v.join(wanted.select("event_id"), "event_id", "left_semi")
    with_card = point_in_time_join(v, card_stats, "card_id", CARD_VALUES, prefix="c_")
    j = point_in_time_join(with_card, merchant_stats, "merchant_id", MERCHANT_VALUES, prefix="m_")
    card_avg = F.coalesce(F.col("c_avg_spend_30d").cast("double"), F.lit(0.0))
    merch_avg = F.coalesce(F.col("m_avg_amount").cast("double"), F.lit(0.0))
    cols = {
        "amount": F.col("amount"),
        "hour_of_day": F.hour("timestamp"), "day_of_week": F.weekday("timestamp"),
        "merchant_category_encoded": category_code(F.col("merchant_category")),
        "pos_type_encoded": pos_code(F.col("pos_type")),
        **{n: F.col(n) for n in FEATURE_NAMES[5:15]},
        "card_risk_score": F.coalesce(F.col("c_risk_score").cast("double"), F.lit(0.0)),
        "merchant_fraud_rate_30d": F.coalesce(F.col("m_fraud_rate_30d").cast("double"), F.lit(0.0)),
        "merchant_avg_amount": merch_avg, "card_avg_spend_30d": card_avg,
        "amount_vs_avg_ratio": ratio_to(F.col("amount"), card_avg),
        "amount_vs_merchant_ratio": ratio_to(F.col("amount"), merch_avg),
    }
    return j.select("event_id", "timestamp", "card_id", *[cols[n].cast("double").alias(n) for n in FEATURE_NAMES])


def training_set(features: DataFrame, final: DataFrame) -> DataFrame:
    """Features of transactions with a confirmed outcome, plus ``is_fraud``."""
    return (features.drop("card_id").join(final.select("event_id", F.col("label").cast("int").alias("is_fraud")),
                                          "event_id"))


def class_balance(train: DataFrame) -> DataFrame:
    agg = train.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud"))
    return agg.select(
        "n_rows", "n_fraud",
        F.when(F.col("n_rows") > 0, round_half_up(F.col("n_fraud") / F.col("n_rows"), 4)).alias("fraud_rate"),
        F.lit(SCALE_POS_WEIGHT).alias("scale_pos_weight"),
        F.when(F.col("n_fraud") > 0, (F.col("n_rows") - F.col("n_fraud")) / F.col("n_fraud")).alias("neg_pos_ratio"))


def holdout_split(train: DataFrame, train_share: float = 0.9) -> DataFrame:
    """First floor(share * n) rows by (timestamp, event_id) train; the rest validate."""
    ranked = running_sums(train.select("event_id", "timestamp", F.lit(1).alias("one")), [],
                          [F.col("timestamp"), F.col("event_id")], ["one"])
    n = train.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(0))
    j = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(n), "_k")
    cut = F.floor(F.lit(train_share) * F.col("n"))
    return j.select("event_id", F.when(F.col("cum_one") <= cut, F.lit("train")).otherwise(F.lit("validation"))
                    .alias("split"))


def _class_ranks(train: DataFrame) -> DataFrame:
    """Rank from 1 within each class by (md5(event_id), event_id), and the class size."""
    rows = train.select("event_id", "is_fraud", F.lit(1).alias("one"))
    ranked = running_sums(rows, ["is_fraud"], [F.md5(F.col("event_id")), F.col("event_id")], ["one"])
    sizes = train.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n_c"))
    return ranked.join(F.broadcast(sizes), "is_fraud")


def stratified_split(train: DataFrame, test_share: float = 0.2) -> DataFrame:
    r = _class_ranks(train)
    return r.select("event_id", "is_fraud",
                    F.when(F.col("cum_one") <= F.ceil(F.lit(test_share) * F.col("n_c")), F.lit("test"))
                    .otherwise(F.lit("train")).alias("split"))


def cv_folds(train: DataFrame, k: int = 5) -> DataFrame:
    r = _class_ranks(train)
    return r.select("event_id", "is_fraud", ((F.col("cum_one") - 1) % k).cast("int").alias("fold"))


def _assembled(df: DataFrame) -> DataFrame:
    va = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features_vec", handleInvalid="keep")
    return va.transform(df)


def fit_gbt(train_rows: DataFrame, rounds: int) -> GBTClassificationModel:
    """Fit boosted trees on rows with the 21 features and ``is_fraud``."""
    trees, cuts, _ = fit_trees(train_rows.withColumn("held", F.lit(False)), list(FEATURE_NAMES), rounds, SCALE_POS_WEIGHT)
    return as_mllib_model(train_rows.sparkSession, trees, cuts, "features_vec")


def rounds_until_patience_ends(losses: list[float], patience: int) -> tuple[int, int]:
    """(rounds up to the best, rounds looked at): the search ends ``patience`` rounds after the last new lowest loss."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        if i - best == patience:
            return best + 1, i + 1
    return best + 1, len(losses)


def fit_with_patience(rows: DataFrame, held: DataFrame, patience: int = PATIENCE,
                      most: int = FULL_ROUNDS) -> tuple[GBTClassificationModel, list[float], int]:
    """The model of the rounds up to the lowest loss on ``held``, the loss after each round, and how many are kept.

    The loss is the mean of -ln(p), p being the probability of the true label.
    Fitting ends when the patience does.  Without held rows, nothing says when to
    stop, and all rounds are kept.
    """
    columns = [*FEATURE_NAMES, "is_fraud"]
    both = (rows.select(*columns, F.lit(False).alias("held"))
            .unionByName(held.select(*columns, F.lit(True).alias("held"))))
    trees, cuts, losses = fit_trees(both, list(FEATURE_NAMES), most, SCALE_POS_WEIGHT,
                                    lambda seen: len(seen) - rounds_until_patience_ends(seen, patience)[0] >= patience)
    kept = rounds_until_patience_ends(losses, patience)[0] if losses else most
    return as_mllib_model(rows.sparkSession, trees[:kept], cuts, "features_vec"), losses, kept


def predict(model: GBTClassificationModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of fraud for each row carrying the 21 feature columns."""
    scored = model.transform(_assembled(rows))
    return scored.select(*keep, vector_to_array("probability")[1].alias("p"))


def score_features_array(model: GBTClassificationModel, rows: DataFrame, features_col: str,
                         keep: list[str]) -> DataFrame:
    """Score rows whose features are a 21-element array; rows the model cannot score get null."""
    arr = F.col(features_col)
    usable = (F.size(arr) == len(FEATURE_NAMES)) & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x))
    cols = [F.when(usable, F.try_element_at(arr, F.lit(i + 1))).cast("double").alias(n)
            for i, n in enumerate(FEATURE_NAMES)]
    staged = rows.select(*keep, usable.alias("_ok"), *cols)
    good = predict(model, staged.where("_ok"), keep)
    bad = staged.where(~F.col("_ok")).select(*keep, F.lit(None).cast("double").alias("p"))
    return good.unionByName(bad)


def feature_importance(model: GBTClassificationModel, spark, k: int = 10) -> DataFrame:
    imp = model.featureImportances.toArray().tolist()
    rows = [(FEATURE_NAMES[i], float(v)) for i, v in enumerate(imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def cross_validate(train: DataFrame, folds: DataFrame, k: int = 5, rounds: int = CV_ROUNDS,
                   parallelism: int = 5) -> DataFrame:
    """Fit one model per fold on the other folds (in parallel jobs) and summarise AUC and AP."""
    data = checkpointed(train.join(folds.select("event_id", "fold"), "event_id"))

    def run(fold: int) -> DataFrame:
        model = fit_gbt(data.where(F.col("fold") != fold), rounds)
        return predict(model, data.where(F.col("fold") == fold), ["event_id", "is_fraud"]) \
            .withColumn("fold", F.lit(fold))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(run, range(k)))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    rows = scored.select(F.col("fold").cast("string").alias("model_version"), F.col("p").alias("fraud_score"),
                         F.col("is_fraud").alias("label"))
    t = ev.score_table(rows)
    per_fold = ev.roc_auc_from_table(t).join(ev.average_precision_from_table(t), "model_version", "left")
    out = per_fold.agg(F.lit(k).alias("n_folds"), round_half_up(F.avg("auc"), 4).alias("mean_auc"),
                       round_half_up(F.stddev_pop("auc"), 4).alias("std_auc"),
                       round_half_up(F.avg("ap"), 4).alias("mean_ap"))
    return out


class ModelCache:
    """Fitted models kept per process, keyed by a digest of their training rows, so jobs on equal data share one fit."""

    _lock = threading.Lock()
    _models: dict = {}

    @classmethod
    def get(cls, key, fit):
        with cls._lock:
            if key not in cls._models:
                cls._models[key] = fit()
            return cls._models[key]


def new_version() -> str:
    return "cand-" + uuid.uuid4().hex[:12]
