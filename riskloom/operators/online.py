"""Online learning from feedback: the example buffer, a frozen scaler, an incremental
logistic model and a per-threshold linear bandit (disjoint LinUCB).

The buffer is bounded by design (the newest ``keep`` examples), so ranking it
is a top-k query; model updates follow one another, one small step per batch.
Bandit state is a sum of per-row outer products, so fitting is a grouped
aggregate and two halves fitted apart add up to the same state.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import round_half_up
from riskloom.functions.constants import (
    FEATURE_NAMES, REWARD_FALSE_NEGATIVE, REWARD_FALSE_POSITIVE, REWARD_TRUE_NEGATIVE, REWARD_TRUE_POSITIVE,
    THRESHOLD_ARMS,
)
from riskloom.functions.ordered import running_sums
from riskloom.session import checkpointed
from riskloom.sources.tables import add_missing, open_table

N_FEATURES = len(FEATURE_NAMES)
BUFFER_SIZE = 10_000
BATCH_SIZE = 100
L2 = 1e-4
CLASS_WEIGHTS = (1.0, 50.0)
STATE_TTL_SECONDS = 24 * 3600


def valid_example() -> Column:
    f = F.col("features")
    return ((F.size(f) == N_FEATURES) & F.forall(f, lambda x: x.isNotNull() & ~F.isnan(x))
            & F.col("label").isin(0, 1))


def kept_examples(examples: DataFrame, keep: int = BUFFER_SIZE) -> DataFrame:
    """The newest ``keep`` rows by timestamp (the buffer trims before validating)."""
    return examples.orderBy(F.col("timestamp").desc()).limit(keep)


def feedback_buffer(examples: DataFrame, keep: int = BUFFER_SIZE, batch: int = BATCH_SIZE) -> DataFrame:
    """Valid kept examples in time order, cut into complete batches of ``batch``."""
    valid = kept_examples(examples, keep).where(valid_example())
    # At most ``keep`` rows: ranking them in one window is bounded by the buffer size.
    w = Window.orderBy("timestamp", F.xxhash64("features"), "label")
    ranked = valid.withColumn("_rank", F.row_number().over(w) - 1)
    n = valid.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(0))
    full = ranked.withColumn("_k", F.lit(0)).join(F.broadcast(n), "_k")
    out = full.where(F.col("_rank") < F.floor(F.col("_n") / batch) * batch)
    return out.select(F.floor(F.col("_rank") / batch).cast("long").alias("batch_id"), "timestamp",
                      F.col("label").cast("int").alias("label"), "features")


def skipped_examples(examples: DataFrame, keep: int = BUFFER_SIZE) -> DataFrame:
    """How many kept examples were malformed and skipped."""
    return kept_examples(examples, keep).agg(F.count_if(~valid_example()).alias("skipped"))


def scaler(batches: DataFrame) -> DataFrame:
    """Per position: mean and population standard deviation over batch 0 (zero read as 1)."""
    b0 = batches.where(F.col("batch_id") == 0)
    aggs = []
    for i in range(N_FEATURES):
        x = F.col("features")[i].cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = b0.agg(*aggs)
    return row.select(F.array(*[F.col(f"m{i}") for i in range(N_FEATURES)]).alias("mean"),
                      F.array(*[F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}"))
                                for i in range(N_FEATURES)]).alias("std"))


def standardize(batches: DataFrame, fitted: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """z = (feature - mean) / std per position, with the scaler frozen from batch 0."""
    fitted = fitted if fitted is not None else scaler(batches)
    j = batches.withColumn("_k", F.lit(0)).join(F.broadcast(fitted.withColumn("_k", F.lit(0))), "_k")
    z = F.transform(F.sequence(F.lit(0), F.lit(N_FEATURES - 1)),
                    lambda i: (F.col("features")[i].cast("double") - F.col("mean")[i]) / F.col("std")[i])
    return j.select(*keep, "batch_id", "timestamp", "label", z.alias("z"))


def learned_batches(z_rows: DataFrame, start: list[float] | None = None, l2: float = L2, class_weights=CLASS_WEIGHTS,
                    eta0: float = 0.1) -> DataFrame:
    """Incremental logistic regression: one weighted gradient step per batch, one row per batch.

    ``before`` and ``after`` are the model around the step: the weights, then the
    intercept.  It begins as ``start``, or as zeros.  Each step needs the one before
    it, so one task reads the batches in order and holds one slice of them at a time.
    """
    schema = ("batch_id long, update_count long, batch_size long, fraud_rate double, loss double, weight_norm double, "
              "batch_time double, before array<double>, after array<double>")

    def learn(slices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = np.array(start or [0.0] * (N_FEATURES + 1))
        for batches in slices:
            rows = []
            for batch in batches.itertuples(index=False):
                x = np.column_stack([np.stack(batch.z), np.ones(len(batch.z))])
                y = np.asarray(batch.label)
                weight = np.where(y == 1, class_weights[1], class_weights[0])
                p = 1 / (1 + np.exp(-np.clip(x @ model, -700, 700)))
                sure = np.maximum(np.where(y == 1, p, 1 - p), 1e-15)
                gradient = (weight * (p - y)) @ x / weight.sum() + l2 * np.append(model[:-1], 0.0)
                after = model - eta0 / math.sqrt(1.0 + batch.batch_id) * gradient
                rows.append((batch.batch_id, batch.batch_id + 1, len(y), float(y.mean()), float(-(weight * np.log(sure)).sum() / weight.sum()),
                             float(np.linalg.norm(after[:-1])), batch.batch_time, model, after))
                model = after
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    batches = z_rows.groupBy("batch_id").agg(F.collect_list(F.struct("timestamp", "label", "z")).alias("r"), F.max("timestamp").alias("batch_time"))
    return (batches.select("batch_id", "batch_time", F.col("r.label").alias("label"), F.col("r.z").alias("z"))
            .repartition(1).sortWithinPartitions("batch_id").mapInPandas(learn, schema))


def margin(model: Column) -> Column:
    """Weights times the standardized features ``z``, plus the intercept."""
    products = F.zip_with("z", F.slice(model, 1, N_FEATURES), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda s, x: s + x) + model[N_FEATURES]


def learn_from_examples(examples: DataFrame, root: str) -> DataFrame:
    """Learn complete batches of new examples with the model kept at ``root``; returns every example learned so far.

    ``examples`` has event_id, seconds (of the outcome's report, which orders them), label,
    features and base_score.  Each gets ``online_score``, from the model as it stood
    before its batch.  Batches are cut and stored first, then learned from the last stored
    model on, so a run that was stopped is completed by the next, and nothing is learned twice.
    The inputs are standardized by the first batch for ever.
    """
    spark = examples.sparkSession
    rows = examples.where(valid_example()).select("event_id", F.lit(0).cast("long").alias("batch_id"), F.col("seconds").alias("timestamp"),
                                                  F.col("label").cast("int"), F.col("features").cast("array<double>"), "base_score")
    cut = open_table(spark, f"{root}/examples", rows.schema)
    new = checkpointed(rows.join(cut.select("event_id"), "event_id", "left_anti").select(*rows.columns))
    before = cut.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    complete = new.count() // BATCH_SIZE * BATCH_SIZE
    ranked = running_sums(new.withColumn("one", F.lit(1)), [], [F.col("timestamp"), F.col("event_id")], ["one"]).where(F.col("cum_one") <= complete)
    (ranked.withColumn("batch_id", (F.floor((F.col("cum_one") - 1) / BATCH_SIZE) + before).cast("long"))
     .select(*rows.columns).write.mode("append").parquet(f"{root}/examples"))

    stored = spark.read.schema(rows.schema).parquet(f"{root}/examples")
    fitted = scaler(stored)
    z = standardize(stored, fitted, ("event_id", "base_score"))
    states = learned_batches(z.where("false")).crossJoin(fitted).schema
    known = open_table(spark, f"{root}/models", states)
    last = known.orderBy(F.desc("batch_id")).first()
    ahead = z.where(F.col("batch_id") > last["batch_id"]) if last else z
    (learned_batches(ahead, last["after"] if last else None).crossJoin(F.broadcast(fitted)).select(*states.names)
     .write.mode("append").parquet(f"{root}/models"))
    models = spark.read.schema(states).parquet(f"{root}/models").select("batch_id", "before")
    return z.join(models, "batch_id").select("event_id", "batch_id", "label", "base_score",
                                             (1 / (1 + F.exp(-margin(F.col("before"))))).alias("online_score"))


def online_score(z_rows: DataFrame, weights, intercept: float, fitted_at: float | None,
                 now: float | None) -> DataFrame:
    """sigmoid(w.z + c), or 0.5 when untrained or when the state is older than 24 hours."""
    stale = weights is None or fitted_at is None or (now is not None and now - fitted_at > STATE_TTL_SECONDS)
    if stale:
        return z_rows.select("batch_id", "timestamp", F.lit(0.5).alias("online_score"))
    model = F.array(*[F.lit(float(v)) for v in [*weights, intercept]])
    return z_rows.select("batch_id", "timestamp", (1 / (1 + F.exp(-margin(model)))).alias("online_score"))


def batch_stats(batches: DataFrame) -> DataFrame:
    agg = batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_size"),
                                          F.max("timestamp").alias("_t"),
                                          F.avg((F.col("label") == 1).cast("double")).alias("_r"))
    return agg.select("batch_id", (F.col("batch_id") + 1).alias("update_count"), "batch_size",
                      F.timestamp_micros(F.round(F.col("_t") * 1e6).cast("long")).alias("batch_time"),
                      round_half_up(F.col("_r"), 4).alias("fraud_rate"))


# ---------------------------------------------------------------- bandit

def bandit_context(feedback: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable decisions with context x, reward and arm (nearest threshold, the lower on ties), and columns to keep."""
    rows = feedback.where(F.col("actual_label").isin(0, 1))
    h = F.col("hour").cast("double")
    x = F.array(F.sin(2 * math.pi * h / 24), F.cos(2 * math.pi * h / 24),
                F.col("merchant_category").cast("double") / 8.0, F.col("fraud_score").cast("double"))
    pred, lab = F.col("predicted_fraud"), F.col("actual_label") == 1
    reward = (F.when(pred & lab, F.lit(REWARD_TRUE_POSITIVE)).when(~pred & ~lab, F.lit(REWARD_TRUE_NEGATIVE))
              .when(pred & ~lab, F.lit(REWARD_FALSE_POSITIVE)).otherwise(F.lit(REWARD_FALSE_NEGATIVE)))
    thr = F.col("chosen_threshold").cast("decimal(20,10)")
    dist = F.array(*[F.struct(F.abs(thr - F.lit(a).cast("decimal(20,10)")).alias("d"), F.lit(a).alias("arm"))
                     for a in THRESHOLD_ARMS])
    return rows.select("event_id", F.array_min(dist)["arm"].alias("arm"), reward.alias("reward"), x.alias("x"),
                       F.to_date("recorded_at").alias("day"), *keep)


def _outer_sums(ctx: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"a{i}{j}") for i in range(4) for j in range(4)]
    aggs += [F.sum(F.col("reward") * F.col("x")[i]).alias(f"b{i}") for i in range(4)]
    return ctx.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *aggs)


def _arms(spark) -> DataFrame:
    return spark.createDataFrame([(a,) for a in THRESHOLD_ARMS], "arm double")


def bandit_fit(ctx: DataFrame) -> DataFrame:
    """Per arm: n, A = I + sum x x^T (row-major), b = sum reward x; unseen arms keep I and 0."""
    sums = _outer_sums(ctx, ["arm"])
    j = _arms(ctx.sparkSession).join(sums, "arm", "left")
    a = F.array(*[F.coalesce(F.col(f"a{i}{j2}"), F.lit(0.0)) + F.lit(1.0 if i == j2 else 0.0)
                  for i in range(4) for j2 in range(4)])
    b = F.array(*[F.coalesce(F.col(f"b{i}"), F.lit(0.0)) for i in range(4)])
    return j.select("arm", F.coalesce("n", F.lit(0)).cast("long").alias("n"), a.alias("a"), b.alias("b"))


def _solve_state(state_rows) -> dict:
    """Per arm (theta = A^-1 b, A^-1) from a 9-row state; an empty state is the identity."""
    out = {}
    for r in state_rows:
        a = np.array(r["a"], dtype=float).reshape(4, 4)
        inv = np.linalg.inv(a)
        out[float(r["arm"])] = (inv @ np.array(r["b"], dtype=float), inv)
    return out


def ucb_columns(theta_inv: dict, alpha: float) -> Column:
    """Array of (ucb, -arm) structs per arm for the row's context ``x``."""
    x = [F.col("x")[i] for i in range(4)]
    items = []
    for arm in THRESHOLD_ARMS:
        theta, inv = theta_inv.get(arm, (np.zeros(4), np.eye(4)))
        mean = sum(F.lit(float(theta[i])) * x[i] for i in range(4))
        quad = sum(F.lit(float(inv[i, j])) * x[i] * x[j] for i in range(4) for j in range(4))
        ucb = mean + F.lit(alpha) * F.sqrt(F.greatest(quad, F.lit(0.0)))
        items.append(F.struct(ucb.alias("ucb"), F.lit(-arm).alias("neg_arm")))
    return F.array(*items)


def bandit_select(ctx: DataFrame, state: DataFrame, alpha: float = 1.5) -> DataFrame:
    """Arm with the largest upper confidence bound per row, the lowest arm on ties."""
    solved = _solve_state(state.collect())  # nine 4x4 matrices
    best = F.array_max(ucb_columns(solved, alpha))
    return ctx.select("event_id", (-best["neg_arm"]).alias("selected_threshold"), best["ucb"].alias("ucb"))


STATE_SCHEMA = "day date, arm double, n bigint, a array<double>, b array<double>"


def bandit_replay(ctx: DataFrame, alpha: float = 1.5, state_path: str | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Each day's rows choose with the bandit fitted on all earlier days.

    Per-(day, arm) sums are aggregated once and accumulated over earlier days
    with a window over the small per-day table; the per-day inverses are solved
    in one Arrow batch per day group.  With ``state_path`` the state after each day
    is kept there, and a later run goes on from the last day kept: it replays and
    returns the days after it only.
    """
    cols = [f"a{i}{j}" for i in range(4) for j in range(4)] + [f"b{i}" for i in range(4)] + ["n"]
    past = None
    if state_path:
        kept = open_table(ctx.sparkSession, state_path, StructType.fromDDL(STATE_SCHEMA), ("day",))
        last = kept.agg(F.max("day")).first()[0]
        if last:
            ctx = ctx.where(F.col("day") > F.lit(last))
            past = kept.where(F.col("day") == F.lit(last)).select(
                "day", "arm", *[(F.col("a")[4 * i + j] - float(i == j)).alias(f"a{i}{j}") for i in range(4) for j in range(4)],
                *[F.col("b")[i].alias(f"b{i}") for i in range(4)], "n")
    daily = _outer_sums(ctx, ["day", "arm"])
    grid = ctx.select("day").distinct().select("day", F.explode(F.array(*[F.lit(a) for a in THRESHOLD_ARMS]))
                                               .alias("arm"))
    full = grid.join(daily, ["day", "arm"], "left").fillna(0, subset=cols)
    full = full if past is None else full.unionByName(past)

    def state_until(row: int) -> DataFrame:
        days = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, row)
        sums = full.select("day", "arm", *[F.coalesce(F.sum(c).over(days), F.lit(0)).alias(c) for c in cols])
        return sums.select(
            "day", "arm", F.col("n").cast("long").alias("n"),
            F.array(*[F.col(f"a{i}{j}") + F.lit(1.0 if i == j else 0.0) for i in range(4) for j in range(4)]).alias("a"),
            F.array(*[F.col(f"b{i}").cast("double") for i in range(4)]).alias("b"))

    state = state_until(-1)
    if state_path:
        add_missing(state_until(0), state_path, ["day", "arm"], ("day",))

    def solve(pdf):
        import pandas as pd
        thetas, invs = [], []
        for a, b in zip(pdf["a"], pdf["b"]):
            inv = np.linalg.inv(np.array(list(a), dtype=float).reshape(4, 4))
            invs.append(inv.reshape(-1).tolist())
            thetas.append((inv @ np.array(list(b), dtype=float)).tolist())
        return pd.DataFrame({"day": pdf["day"], "arm": pdf["arm"], "theta": thetas, "inv": invs})

    solved = state.groupBy("day").applyInPandas(solve, "day date, arm double, theta array<double>, inv array<double>")
    per_day = solved.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("arm", "theta", "inv"))).alias("s"))
    j = ctx.join(per_day, "day")
    x = [F.col("x")[i] for i in range(4)]

    def ucb(s):
        mean = sum(s["theta"][i] * x[i] for i in range(4))
        quad = sum(s["inv"][i * 4 + k] * x[i] * x[k] for i in range(4) for k in range(4))
        return F.struct((mean + F.lit(alpha) * F.sqrt(F.greatest(quad, F.lit(0.0)))).alias("ucb"),
                        (-s["arm"]).alias("neg_arm"))

    best = F.array_max(F.transform("s", ucb))
    return j.select("event_id", "day", (-best["neg_arm"]).alias("selected_threshold"), best["ucb"].alias("ucb"), *keep)


def policy_backtest(feedback: DataFrame, alpha: float = 1.5) -> DataFrame:
    """What three threshold policies would have earned each day on the outcomes now known.

    ``tuned`` uses the threshold the bandit, fitted on earlier days, selects;
    ``logged`` the one then in use; ``fixed`` 0.5.  Rewards are summed from
    counts, so they do not depend on the order of rows.
    """
    kept = ("fraud_score", "actual_label", "chosen_threshold")
    rows = bandit_replay(bandit_context(feedback, kept), alpha, keep=kept)
    policies = {"tuned": F.col("selected_threshold"), "logged": F.col("chosen_threshold"), "fixed": F.lit(0.5)}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("policy"), (F.col("fraud_score") >= threshold).alias("flagged"))
                               for name, threshold in policies.items()]))
    fraud, flagged = F.col("actual_label") == 1, F.col("d.flagged")
    counts = (rows.select("day", "actual_label", each.alias("d")).groupBy("day", F.col("d.policy").alias("policy"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(flagged & fraud).alias("caught"),
                   F.count_if(~flagged & fraud).alias("missed"), F.count_if(flagged & ~fraud).alias("false_alarms")))
    passed = F.col("n") - F.col("caught") - F.col("missed") - F.col("false_alarms")
    reward = (F.col("caught") * REWARD_TRUE_POSITIVE + passed * REWARD_TRUE_NEGATIVE
              + F.col("false_alarms") * REWARD_FALSE_POSITIVE + F.col("missed") * REWARD_FALSE_NEGATIVE)
    return counts.select("*", reward.cast("double").alias("reward"))
