"""Drift and data-quality checks between a baseline and a current window of scored traffic.

Feature vectors are unpivoted into (feature, value) rows; each statistic is an
aggregate over those rows, so the work is spread by feature and value rather
than gathered per window.  Statistics follow the textbook definitions:
two-sample Kolmogorov-Smirnov, Pearson chi-square with Jensen-Shannon
distance, and the population stability index.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskloom.functions.constants import (
    CATEGORICAL_FEATURES, CRITICAL_FEATURES, FEATURE_NAMES, NUMERIC_FEATURES,
)
from riskloom.functions.ordered import percentiles, running_sums
from riskloom.operators.feature_store import ts_lit
from riskloom.session import checkpointed

BASE_START, BASE_END = "2025-04-01T00:00:00Z", "2025-04-16T00:00:00Z"
CUR_START, CUR_END = "2025-04-26T00:00:00Z", "2025-05-01T00:00:00Z"
DRIFT_SHARE_LIMIT = 0.30
PSI_LIMIT = 0.25
SHARE_FLOOR = 1e-4


def in_period(df: DataFrame, start, end, col: str = "timestamp") -> DataFrame:
    return df.where((F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end)))


def feature_values(rows: DataFrame, names=FEATURE_NAMES, keep=("timestamp",)) -> DataFrame:
    """(feature, value) per row and named feature, nulls and NaN left out."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"),
                 F.try_element_at("features", F.lit(FEATURE_NAMES.index(n) + 1)).cast("double").alias("value"))
        for n in names]))
    long = rows.select(*keep, pairs.alias("p")).select(*keep, "p.feature", "p.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _names_df(spark, names) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "feature string")


def ks_p_value(stat: Column, n: Column, m: Column) -> Column:
    """Asymptotic two-sample KS p-value Q(lambda), lambda = D * sqrt(n m / (n + m)), clipped to [0, 1].

    Q(l) = 2 sum_k (-1)^(k-1) exp(-2 k^2 l^2) converges fast for l >= 1; below
    that the equal theta-function form 1 - sqrt(2 pi)/l sum_k exp(-(2k-1)^2 pi^2 / (8 l^2))
    is used, which also gives Q(0) = 1.
    """
    lam = stat * F.sqrt(n * m / (n + m))
    big = sum(((-1.0) ** (k - 1)) * F.exp(F.lit(-2.0 * k * k) * lam * lam) for k in range(1, 13)) * 2.0
    small_terms = sum(F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (lam * lam)) for k in range(1, 9))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * small_terms
    q = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.0, small).otherwise(big)
    return F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))


def ks_statistics(base_vals: DataFrame, cur_vals: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per feature (and group): n_base, n_cur and sup |F_base - F_cur| over all values."""
    group = group or []
    keys = ["feature", *group]
    both = (base_vals.select(*keys, "value", F.lit(1).alias("b"), F.lit(0).alias("c"))
            .unionByName(cur_vals.select(*keys, "value", F.lit(0).alias("b"), F.lit(1).alias("c"))))
    counts = both.groupBy(*keys, "value").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    totals = counts.groupBy(*keys).agg(F.sum("b").alias("n_base"), F.sum("c").alias("n_cur"))
    cum = running_sums(counts, keys, [F.col("value")], ["b", "c"])
    diffs = cum.join(totals, keys).select(
        *keys, F.abs(F.try_divide("cum_b", "n_base") - F.try_divide("cum_c", "n_cur")).alias("d"))
    return totals.join(diffs.groupBy(*keys).agg(F.max("d").alias("ks_stat")), keys, "left")


def numeric_drift(base_rows: DataFrame, cur_rows: DataFrame, features=NUMERIC_FEATURES,
                  min_effect: float = 0.0, alpha: float = 0.05) -> DataFrame:
    """KS test per numeric feature; drifted when p < alpha and the statistic reaches min_effect."""
    stats = ks_statistics(feature_values(base_rows, features), feature_values(cur_rows, features))
    return finish_ks(stats, base_rows.sparkSession, features, min_effect, alpha)


def finish_ks(stats: DataFrame, spark, features, min_effect: float = 0.0, alpha: float = 0.05) -> DataFrame:
    names = _names_df(spark, features)
    j = names.join(stats, "feature", "left")
    nb = F.coalesce(F.col("n_base"), F.lit(0)).cast("long")
    nc = F.coalesce(F.col("n_cur"), F.lit(0)).cast("long")
    both = (nb > 0) & (nc > 0)
    ks = F.when(both, F.col("ks_stat"))
    p = F.when(both, ks_p_value(F.col("ks_stat"), nb.cast("double"), nc.cast("double")))
    return j.select("feature", nb.alias("n_base"), nc.alias("n_cur"), ks.alias("ks_stat"), p.alias("p_value"),
                    F.when(both, (p < alpha) & (F.col("ks_stat") >= min_effect)).alias("drifted"))


def approx_numeric_drift(base_rows: DataFrame, cur_rows: DataFrame, features=NUMERIC_FEATURES,
                         accuracy: int = 10000, min_effect: float = 0.0, alpha: float = 0.05) -> DataFrame:
    """KS statistics from quantile sketches, for windows too large for exact ranking.

    Each side's distribution is summarised by ``percentile_approx`` at a grid of
    probabilities; the statistic is evaluated at the pooled grid points.  The
    error is bounded by the grid step plus the sketch's rank error (1/accuracy).
    """
    grid = [i / 400.0 for i in range(1, 400)]
    b = feature_values(base_rows, features)
    c = feature_values(cur_rows, features)
    qb = b.groupBy("feature").agg(F.percentile_approx("value", grid, accuracy).alias("qb"),
                                  F.count(F.lit(1)).alias("n_base"), F.min("value").alias("minb"),
                                  F.max("value").alias("maxb"))
    qc = c.groupBy("feature").agg(F.percentile_approx("value", grid, accuracy).alias("qc"),
                                  F.count(F.lit(1)).alias("n_cur"), F.min("value").alias("minc"),
                                  F.max("value").alias("maxc"))
    j = qb.join(qc, "feature", "full")

    def cdf(qs: Column, lo: Column, hi: Column, x: Column) -> Column:
        # Empirical CDF from sorted quantiles: share of grid points <= x, with exact ends.
        k = F.size(F.filter(qs, lambda q: q <= x))
        inner = k.cast("double") / F.lit(float(len(grid) + 1))
        return F.when(x < lo, F.lit(0.0)).when(x >= hi, F.lit(1.0)).otherwise(inner)

    pts = F.array_union(F.array_union(F.col("qb"), F.col("qc")),
                        F.array(F.col("minb"), F.col("maxb"), F.col("minc"), F.col("maxc")))
    ks = F.array_max(F.transform(pts, lambda x: F.abs(cdf(F.col("qb"), F.col("minb"), F.col("maxb"), x)
                                                     - cdf(F.col("qc"), F.col("minc"), F.col("maxc"), x))))
    stats = j.select("feature", "n_base", "n_cur", ks.alias("ks_stat"))
    return finish_ks(stats, base_rows.sparkSession, features, min_effect, alpha)


def _chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution, by its finite sum for whole degrees of freedom."""
    if dof <= 0 or x <= 0:
        return 1.0
    half = x / 2
    powers = [n / 2 for n in range(dof % 2, dof - 1, 2)]
    tail = math.fsum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)
    return min(1.0, tail + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def _chi2_sf_series(stat: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([None if (s is None or pd.isna(s)) else _chi2_sf(float(s), int(k))
                      for s, k in zip(stat, dof)], dtype="float64")


def chi2_p_value(stat: Column, dof: Column) -> Column:
    """Chi-square upper-tail p-value; one small Arrow batch per feature row."""
    return pandas_udf(_chi2_sf_series, "double")(stat, dof)


def _category_statistics(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Chi-square and Jensen-Shannon divergence per ``keys`` of the counts b and c of each category."""
    tot = cells.groupBy(*keys).agg(F.sum("b").alias("nb"), F.sum("c").alias("nc"),
                                       F.count(F.lit(1)).alias("k"))
    x = cells.join(tot, keys)
    grand = F.col("nb") + F.col("nc")
    col_tot = F.col("b") + F.col("c")
    eb, ec = F.col("nb") * col_tot / grand, F.col("nc") * col_tot / grand
    chi_cell = (F.when(eb > 0, (F.col("b") - eb) ** 2 / eb).otherwise(0.0)
                + F.when(ec > 0, (F.col("c") - ec) ** 2 / ec).otherwise(0.0))
    p, q = F.try_divide("b", "nb"), F.try_divide("c", "nc")
    mid = (p + q) / 2

    def kl_term(s):
        return F.when(s > 0, s * F.log2(s / mid)).otherwise(0.0)

    js_cell = 0.5 * kl_term(p) + 0.5 * kl_term(q)
    return x.groupBy(*keys).agg(F.sum(chi_cell).alias("chi2"), F.sum(js_cell).alias("js"),
                                F.first("k").alias("k"), F.first("nb").alias("nb"), F.first("nc").alias("nc"))


def categorical_drift(base_rows: DataFrame, cur_rows: DataFrame, features=CATEGORICAL_FEATURES,
                      alpha: float = 0.05) -> DataFrame:
    """Chi-square test and Jensen-Shannon distance of category shares per feature."""
    b = feature_values(base_rows, features).select("feature", "value", F.lit(1).alias("b"), F.lit(0).alias("c"))
    c = feature_values(cur_rows, features).select("feature", "value", F.lit(0).alias("b"), F.lit(1).alias("c"))
    cells = b.unionByName(c).groupBy("feature", "value").agg(F.sum("b").alias("b"), F.sum("c").alias("c"))
    agg = _category_statistics(cells, ["feature"])
    names = _names_df(base_rows.sparkSession, features)
    j = names.join(agg, "feature", "left")
    ok = (F.col("nb") > 0) & (F.col("nc") > 0)
    pval = F.when(F.col("k") <= 1, F.lit(1.0)).otherwise(chi2_p_value(F.col("chi2"), F.col("k") - 1))
    return j.select("feature", F.col("k").cast("int").alias("n_categories"),
                    F.when(ok, F.col("chi2")).alias("chi2"), F.when(ok, pval).alias("p_value"),
                    F.when(ok, F.sqrt(F.greatest(F.col("js"), F.lit(0.0)))).alias("js_distance"),
                    F.when(ok, pval < alpha).alias("drifted"))


def categorical_by_window(base_rows: DataFrame, cur_rows: DataFrame, width_minutes: int = 60, step_minutes: int = 15,
                          features=CATEGORICAL_FEATURES, alpha: float = 0.05) -> DataFrame:
    """Whether each categorical feature of each window drifted by the chi-square test against the whole baseline."""
    start = F.window("timestamp", f"{width_minutes} minutes", f"{step_minutes} minutes")["start"]
    keys = ["window_start", "feature"]
    cur = (feature_values(cur_rows, features).select(start.alias("window_start"), "feature", "value")
           .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c")))
    base = feature_values(base_rows, features).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("b"))
    # Every window meets the few categories of the baseline, and adds those that only it has.
    cells = (cur.select(*keys).distinct().join(base, "feature").withColumn("c", F.lit(0))
             .unionByName(cur.withColumn("b", F.lit(0))).groupBy(*keys, "value").agg(F.sum("b").alias("b"), F.sum("c").alias("c")))
    tested = _category_statistics(cells, keys).where("nb > 0 and k > 1")
    return tested.select(*keys, (chi2_p_value(F.col("chi2"), F.col("k") - 1) < alpha).alias("drifted"))


def _psi(shares: DataFrame) -> Column:
    """Null when a side holds no rows."""
    r = F.when(F.col("r").isNotNull(), F.greatest(F.col("r"), F.lit(SHARE_FLOOR)))
    c = F.when(F.col("c").isNotNull(), F.greatest(F.col("c"), F.lit(SHARE_FLOOR)))
    return F.sum((c - r) * F.log(c / r))


def target_psi(base_rows: DataFrame, cur_rows: DataFrame) -> DataFrame:
    """PSI of the flag (two categories) and of the score (ten baseline-decile bins)."""
    spark = base_rows.sparkSession
    sides = (base_rows.select(F.lit(1).alias("b"), "is_fraud", "fraud_score")
             .unionByName(cur_rows.select(F.lit(0).alias("b"), "is_fraud", "fraud_score")))
    flag = sides.where(F.col("is_fraud").isNotNull()).groupBy("is_fraud").agg(
        F.sum("b").alias("nb"), F.count(F.lit(1)).alias("n"))
    cats = spark.createDataFrame([(True,), (False,)], "is_fraud boolean")
    flag_tot = flag.agg(F.sum("nb").alias("tb"), F.sum(F.col("n") - F.col("nb")).alias("tc"))
    flag_sh = (cats.join(flag, "is_fraud", "left").withColumn("_k", F.lit(0))
               .join(F.broadcast(flag_tot.withColumn("_k", F.lit(0))), "_k")
               .select(F.try_divide(F.coalesce("nb", F.lit(0)), "tb").alias("r"),
                       F.try_divide(F.coalesce("n", F.lit(0)) - F.coalesce("nb", F.lit(0)), "tc").alias("c")))
    flag_psi = flag_sh.agg(_psi(flag_sh).alias("psi")).select(F.lit("is_fraud").alias("column"), "psi")

    scores = sides.where(F.col("fraud_score").isNotNull() & ~F.isnan("fraud_score"))
    edges = percentiles(scores.where("b = 1"), [], "fraud_score", [i / 10 for i in range(1, 10)]).select(
        F.col("q").alias("edges"), F.lit(0).alias("_k"))
    binned = (scores.withColumn("_k", F.lit(0)).join(F.broadcast(edges), "_k")
              .select("b", F.size(F.filter("edges", lambda e: F.col("fraud_score") > e)).alias("bin")))
    per_bin = binned.groupBy("bin").agg(F.sum("b").alias("nb"), F.count(F.lit(1)).alias("n"))
    bins = spark.range(10).select(F.col("id").cast("int").alias("bin"))
    tot = per_bin.agg(F.sum("nb").alias("tb"), F.sum(F.col("n") - F.col("nb")).alias("tc")).withColumn("_k", F.lit(0))
    sh = (bins.join(per_bin, "bin", "left").withColumn("_k", F.lit(0)).join(F.broadcast(tot), "_k")
          .select(F.try_divide(F.coalesce("nb", F.lit(0)), "tb").alias("r"),
                  F.try_divide(F.coalesce("n", F.lit(0)) - F.coalesce("nb", F.lit(0)), "tc").alias("c")))
    score_psi = sh.agg(_psi(sh).alias("psi")).select(F.lit("fraud_score").alias("column"), "psi")
    return flag_psi.unionByName(score_psi)


def data_quality_profile(cur_rows: DataFrame, missing_limit: float = 0.01) -> DataFrame:
    """Per feature and the score: rows, missing share, min, max, mean and an issue note.

    Without rows, each column still has its line, with a count of zero.
    """
    cols = [*FEATURE_NAMES, "fraud_score"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"),
                 (F.try_element_at("features", F.lit(FEATURE_NAMES.index(n) + 1)) if n != "fraud_score"
                  else F.col("fraud_score")).cast("double").alias("value"))
        for n in cols]))
    long = cur_rows.select(pairs.alias("p")).select("p.*")
    missing = F.col("value").isNull() | F.isnan("value")
    ok_val = F.when(~missing, F.col("value"))
    agg = long.groupBy("column").agg(F.count(F.lit(1)).alias("n"), F.count_if(missing).alias("n_missing"),
                                     F.min(ok_val).alias("min"), F.max(ok_val).alias("max"),
                                     F.avg(ok_val).alias("mean"))
    named = cur_rows.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    agg = F.broadcast(named).join(agg, "column", "left").fillna(0, ["n", "n_missing"])
    share = F.try_divide("n_missing", "n")
    issue = F.coalesce(share > missing_limit, F.lit(False))
    return agg.select("column", F.col("n").cast("long"), share.alias("missing_share"), "min", "max", "mean",
                      issue.alias("issue"),
                      F.when(issue, F.format_string("%s: %.1f%% missing", F.col("column"), share * 100))
                      .alias("note"))


def drift_summary(numeric: DataFrame, categorical: DataFrame, n_features: int = len(FEATURE_NAMES)) -> DataFrame:
    """Share and sorted names of drifted features."""
    flags = numeric.select("feature", "drifted").unionByName(categorical.select("feature", "drifted"))
    return flags.agg(
        F.lit(n_features).alias("n_features"),
        F.count_if(F.col("drifted")).cast("int").alias("n_drifted"),
        (F.count_if(F.col("drifted")) / F.lit(float(n_features))).alias("drift_share"),
        F.coalesce(F.array_sort(F.collect_list(F.when(F.col("drifted"), F.col("feature")))),
                   F.array().cast("array<string>")).alias("drifted_features"))


def retrain_decision(summary: DataFrame, psi: DataFrame) -> DataFrame:
    """First matching rule: drift share, target PSI, then two or more critical features drifted."""
    score_psi = psi.where(F.col("column") == "fraud_score").select(F.col("psi").alias("target_psi"))
    j = summary.withColumn("_k", F.lit(0)).join(score_psi.withColumn("_k", F.lit(0)), "_k", "left")
    critical = F.array_sort(F.array_intersect("drifted_features", F.array(*[F.lit(c) for c in CRITICAL_FEATURES])))
    share, p = F.col("drift_share"), F.coalesce(F.col("target_psi"), F.lit(0.0))
    return j.select(
        "drift_share", "drifted_features", "target_psi",
        ((share > DRIFT_SHARE_LIMIT) | (p > PSI_LIMIT) | (F.size(critical) >= 2)).alias("should_retrain"),
        F.when(share > DRIFT_SHARE_LIMIT, F.format_string("feature_drift:%.3f>0.3", share))
        .when(p > PSI_LIMIT, F.format_string("target_psi:%.3f>0.25", p))
        .when(F.size(critical) >= 2, F.concat(F.lit("critical_features_drifted:"), F.array_join(critical, ",")))
        .otherwise(F.lit("ok")).alias("reason"))


def drift_by_window(base_rows: DataFrame, cur_rows: DataFrame,
                    width_minutes: int = 60, step_minutes: int = 15, features=NUMERIC_FEATURES,
                    min_effect: float = 0.0, alpha: float = 0.05) -> DataFrame:
    """KS drift of each numeric feature for one-hour windows every 15 minutes against the whole baseline.

    Windows are aligned to the UTC clock; a row falls in every window that covers
    it.  A window that reaches beyond the current rows' period keeps its own start
    and end.  Between two consecutive values
    of a window the window's CDF is flat while the baseline's rises, so the
    statistic is the largest of |Fb(v) - Fc(v)| and |Fb(v-) - Fc(previous v)|
    over the window's own values: the baseline CDF is only needed at those
    values, which a running sum over the union of both sides provides.

    Values are counted once for each slot, a stretch of time that no window cuts, and meet
    the baseline there.  Only these counts go to the windows that cover the slot.
    """
    slot_minutes = math.gcd(width_minutes, step_minutes)
    win = F.window("slot", f"{width_minutes} minutes", f"{step_minutes} minutes")
    slot = F.window("timestamp", f"{slot_minutes} minutes")["start"].alias("slot")
    n_rows = (cur_rows.select(slot).groupBy("slot").agg(F.count(F.lit(1)).alias("n")).select(win["start"].alias("window_start"), "n")
              .groupBy("window_start").agg(F.sum("n").alias("n")))
    base_counts = checkpointed(feature_values(base_rows, features).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("b")))
    base_tot = base_counts.groupBy("feature").agg(F.sum("b").alias("n_base"))
    in_slots = checkpointed(feature_values(cur_rows, features).select(slot, "feature", "value")
                            .groupBy("slot", "feature", "value").agg(F.count(F.lit(1)).alias("c")))

    # Baseline rows below, and at or below, each value any window holds.
    probe = in_slots.select("feature", "value", F.lit(0).alias("b"), F.lit(1).alias("held"))
    steps = (base_counts.select("feature", "value", "b", F.lit(0).alias("held")).unionByName(probe)
             .groupBy("feature", "value").agg(F.sum("b").alias("b"), F.max("held").alias("held")))
    fb = (running_sums(steps, ["feature"], [F.col("value")], ["b"]).where("held = 1").join(F.broadcast(base_tot), "feature")
          .select("feature", "value", (F.col("cum_b") / F.col("n_base")).alias("fb_le"),
                  ((F.col("cum_b") - F.col("b")) / F.col("n_base")).alias("fb_lt")))

    # A window's values of a feature are sorted in one task.  Equal ones, of several slots, count at the last and first of them.
    held = in_slots.join(fb, ["feature", "value"]).select(win["start"].alias("window_start"), "feature", "value", "c", "fb_le", "fb_lt")
    whole = Window.partitionBy("window_start", "feature")
    by_value = whole.orderBy("value")
    j = held.select("*", F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_c"),
                    F.lag("value").over(by_value).alias("before"), F.lead("value").over(by_value).alias("after"),
                    F.sum("c").over(whole).alias("n_cur"))
    fc, fc_prev = F.col("cum_c") / F.col("n_cur"), (F.col("cum_c") - F.col("c")) / F.col("n_cur")
    d = F.greatest(F.when(~F.col("after").eqNullSafe(F.col("value")), F.abs(F.col("fb_le") - fc)),
                   F.when(~F.col("before").eqNullSafe(F.col("value")), F.abs(F.col("fb_lt") - fc_prev)))
    ks = (j.groupBy("window_start", "feature").agg(F.max(d).alias("ks_stat"), F.first("n_cur").alias("n_cur"))
          .join(F.broadcast(base_tot), "feature")
          .withColumn("window_end", F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(width_minutes))))
    out = ks.join(n_rows, "window_start")
    p = ks_p_value(F.col("ks_stat"), F.col("n_base").cast("double"), F.col("n_cur").cast("double"))
    return out.select("window_start", "window_end", "feature", F.col("n").cast("long"), "ks_stat",
                      ((p < alpha) & (F.col("ks_stat") >= min_effect)).alias("drifted"))
