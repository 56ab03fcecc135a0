"""Model evaluation: confusion metrics, ROC and precision-recall curves and their areas.

Every curve starts from one table: per (group, distinct score) the number of
positive and negative rows, with running totals in descending score order.
Rows collapse to distinct scores before any ordering, and the running totals
come from ``running_sums``, which keeps a large group spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ordered import running_sums


def score_table(rows: DataFrame, group: str = "model_version", score: str = "fraud_score",
                label: str = "label") -> DataFrame:
    """Per (group, distinct score): pos, neg; tp, fp = rows with score >= s; rank j (1 = highest);
    P, N and m (distinct scores) of the group."""
    counts = (rows.where(F.col(label).isNotNull() & F.col(score).isNotNull())
              .groupBy(F.col(group).alias("grp"), F.col(score).cast("double").alias("score"))
              .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
              .withColumn("one", F.lit(1)))
    cum = running_sums(counts, ["grp"], [-F.col("score")], ["pos", "neg", "one"])
    totals = counts.groupBy("grp").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                       F.count(F.lit(1)).alias("m"))
    return (cum.join(totals, "grp")
            .select("grp", "score", "pos", "neg",
                    F.col("cum_pos").cast("long").alias("tp"), F.col("cum_neg").cast("long").alias("fp"),
                    F.col("cum_one").cast("long").alias("j"), "P", "N", "m"))


def threshold_metrics(rows: DataFrame, thresholds=(0.5,), group: str = "model_version",
                      score: str = "fraud_score", label: str = "label") -> DataFrame:
    """Confusion counts and rates per (group, threshold); flagged means score >= threshold."""
    s, y = F.col(score), F.col(label)
    ev = rows.where(y.isNotNull())
    aggs = []
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((s >= F.lit(t)) & (y == 1)).alias(f"tp{i}"),
                 F.count_if((s >= F.lit(t)) & (y != 1)).alias(f"fp{i}")]
    per = ev.groupBy(F.col(group).alias("model_version")).agg(
        F.count_if(y == 1).alias("P"), F.count_if(y != 1).alias("N"), *aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                                         F.col(f"fp{i}").alias("fp")) for i, t in enumerate(thresholds)]))
    long = per.select("model_version", "P", "N", stack.alias("r")).select(
        "model_version", "P", "N", "r.*")

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("P"))
    return long.select(
        "model_version", "threshold", "tp", "fp",
        (F.col("P") - F.col("tp")).alias("fn"), (F.col("N") - F.col("fp")).alias("tn"),
        prec.alias("precision"), rec.alias("recall"),
        ratio(2 * prec * rec, prec + rec).alias("f1"),
        rec.alias("tpr"), ratio(F.col("fp"), F.col("N")).alias("fpr"))


def roc_auc_from_table(t: DataFrame) -> DataFrame:
    """AUC = P(positive scores higher) + half the ties, per group with both classes."""
    agg = t.groupBy("grp").agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / F.lit(2.0))).alias("_wins"),
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"))
    return (agg.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0))
            .select(F.col("grp").alias("model_version"),
                    (F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
                    F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg")))


def roc_auc(rows: DataFrame, **kw) -> DataFrame:
    return roc_auc_from_table(score_table(rows, **kw))


def average_precision_from_table(t: DataFrame) -> DataFrame:
    """Step-wise area: sum over distinct scores of (pos / P) * precision at that score."""
    return (t.where(F.col("P") > 0).groupBy("grp")
            .agg(F.sum(F.col("pos") / F.col("P") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("ap"))
            .select(F.col("grp").alias("model_version"), "ap"))


def average_precision(rows: DataFrame, **kw) -> DataFrame:
    return average_precision_from_table(score_table(rows, **kw))


def pr_curve(rows: DataFrame, **kw) -> DataFrame:
    """One point per distinct score in ascending threshold (idx 0..m-1), then (1, 0, null) at idx m."""
    t = score_table(rows, **kw).where(F.col("P") > 0)
    points = t.select(F.col("grp").alias("model_version"), (F.col("m") - F.col("j")).cast("int").alias("idx"),
                      (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      (F.col("tp") / F.col("P")).alias("recall"), F.col("score").alias("threshold"))
    ends = (t.select("grp", "m").dropDuplicates(["grp"])
            .select(F.col("grp").alias("model_version"), F.col("m").cast("int").alias("idx"),
                    F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
                    F.lit(None).cast("double").alias("threshold")))
    return points.unionByName(ends)


def roc_curve(rows: DataFrame, **kw) -> DataFrame:
    """ROC points with collinear ones removed, after a leading (0, 0, +inf) point.

    Point i (descending score) is kept when first, last, or when the counts of
    the next distinct score differ from its own (a non-zero second difference
    of tp or fp).  The next point's counts come from an equi-join on rank.
    """
    t = score_table(rows, **kw).where((F.col("P") > 0) & (F.col("N") > 0))
    nxt = t.select("grp", (F.col("j") - 1).alias("j"), F.col("pos").alias("pos_next"),
                   F.col("neg").alias("neg_next"))
    marked = t.join(nxt, ["grp", "j"], "left").withColumn(
        "keep", (F.col("j") == 1) | (F.col("j") == F.col("m"))
        | (F.col("pos_next") != F.col("pos")) | (F.col("neg_next") != F.col("neg")))
    kept = marked.where("keep").withColumn("one", F.lit(1))
    ranked = running_sums(kept, ["grp"], [F.col("j")], ["one"])
    points = ranked.select(F.col("grp").alias("model_version"), F.col("cum_one").cast("int").alias("idx"),
                           (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"),
                           F.col("score").alias("threshold"))
    start = (t.select("grp").distinct()
             .select(F.col("grp").alias("model_version"), F.lit(0).alias("idx"), F.lit(0.0).alias("fpr"),
                     F.lit(0.0).alias("tpr"), F.lit(float("inf")).alias("threshold")))
    return start.unionByName(points)


def quality_gate(rows: DataFrame, min_auc: float = 0.97, min_ap: float = 0.80, **kw) -> DataFrame:
    """Pass or fail each group against minimum AUC and average precision."""
    t = score_table(rows, **kw)
    j = roc_auc_from_table(t).join(average_precision_from_table(t), "model_version")
    fails = F.array_compact(F.array(F.when(F.col("auc") < min_auc, F.lit("auc")),
                                    F.when(F.col("ap") < min_ap, F.lit("ap"))))
    return j.select("model_version", "auc", "ap",
                    ((F.col("auc") >= min_auc) & (F.col("ap") >= min_ap)).alias("passed"),
                    F.when(F.size(fails) == 0, F.lit("ok")).otherwise(F.array_join(fails, ",")).alias("reason"))
