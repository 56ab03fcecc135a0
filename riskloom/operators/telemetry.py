"""Service telemetry over the scoring request log: latency profiles, histograms, SLA and alerts.

The service keeps in-process buffers and metric rules; here the same questions
are answered over a request log of any size with grouped aggregates, time
windows and running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import round_half_up
from riskloom.functions.constants import LATENCY_BOUNDS_MS
from riskloom.functions.ordered import percentiles, running_sums

STAGES = ("parse_ms", "feature_ms", "infer_ms", "build_ms", "total_ms")
QUANTILES = (0.5, 0.95, 0.99, 0.999)


def stage_samples(log: DataFrame) -> DataFrame:
    """(config, stage, value, received_at, request_id) per request and stage with a value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("double").alias("value"))
                                for s in STAGES]))
    return (log.select("config", "received_at", "request_id", pairs.alias("p"))
            .select("config", F.col("p.stage").alias("stage"), F.col("p.value").alias("value"),
                    "received_at", "request_id")
            .where(F.col("value").isNotNull()))


def _last_n(samples: DataFrame, last_n: int | None) -> DataFrame:
    if last_n is None:
        return samples
    w = Window.partitionBy("config", "stage").orderBy(F.col("received_at").desc(), F.col("request_id").desc())
    return samples.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= last_n).drop("_r")


def latency_summary(log: DataFrame, last_n: int | None = None) -> DataFrame:
    """Count, mean, interpolated p50/p95/p99/p99.9 and max per (config, stage), 2 places."""
    s = _last_n(stage_samples(log), last_n)
    agg = s.groupBy("config", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.max("value").alias("max"))
    agg = agg.join(percentiles(s, ["config", "stage"], "value", list(QUANTILES)), ["config", "stage"])
    return agg.select("config", "stage", "n", round_half_up(F.col("mean"), 2).alias("mean"),
                      *[round_half_up(F.col("q")[i], 2).alias(n) for i, n in enumerate(("p50", "p95", "p99", "p999"))],
                      round_half_up(F.col("max"), 2).alias("max"))


def approx_latency_summary(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As latency_summary with sketch percentiles (rank error about n / accuracy)."""
    s = stage_samples(log)
    agg = s.groupBy("config", "stage").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("q"), F.max("value").alias("max"))
    return agg.select("config", "stage", "n", "mean",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99", "p999"))], "max")


def score_time(log: DataFrame) -> Column:
    return F.when(F.col("status_code") == 200, F.col("feature_ms") + F.col("infer_ms"))


def latency_histogram(log: DataFrame, bounds=LATENCY_BOUNDS_MS) -> DataFrame:
    """Cumulative counts of score time <= each bound (then +inf) per (config, path)."""
    t = log.select("config", "path", score_time(log).alias("t")).where(F.col("t").isNotNull())
    agg = t.groupBy("config", "path").agg(
        *[F.count_if(F.col("t") <= b).alias(f"c{i}") for i, b in enumerate(bounds)],
        F.count(F.lit(1)).alias("c_inf"))
    rows = [F.struct(F.lit(float(b)).alias("le"), F.col(f"c{i}").alias("count")) for i, b in enumerate(bounds)]
    rows.append(F.struct(F.lit(float("inf")).alias("le"), F.col("c_inf").alias("count")))
    return agg.select("config", "path", F.explode(F.array(*rows)).alias("r")).select(
        "config", "path", "r.le", F.col("r.count").cast("long").alias("count"))


def latency_cdf(log: DataFrame) -> DataFrame:
    """Empirical CDF of total_ms over status-200 requests per config."""
    ok = log.where(F.col("status_code") == 200).where(F.col("total_ms").isNotNull())
    counts = ok.groupBy("config", "total_ms").agg(F.count(F.lit(1)).alias("k"))
    totals = counts.groupBy("config").agg(F.sum("k").alias("n"))
    cum = running_sums(counts, ["config"], [F.col("total_ms")], ["k"])
    return cum.join(totals, "config").select(
        "config", "total_ms", F.col("cum_k").cast("long").alias("n_le"), (F.col("cum_k") / F.col("n")).alias("cdf"))


def _sla_aggs(log: DataFrame, sla_ms: float, slow_ms: float | None, with_mean: bool):
    failed = F.col("status_code") != 200
    if slow_ms is not None:
        failed = failed | (F.col("total_ms") > F.lit(slow_ms))
    ok_t = F.when(~failed, F.col("total_ms"))
    aggs = [F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failures"),
            F.min("received_at").alias("_t0"), F.max("received_at").alias("_t1")]
    if with_mean:
        aggs += [F.avg(ok_t).alias("_mean"), F.max(ok_t).alias("_max")]
    ranked = percentiles(log.select("config", ok_t.alias("t")), ["config"], "t", [0.5, 0.95, 0.99])
    agg = log.groupBy("config").agg(*aggs).join(ranked.withColumnRenamed("q", "_q"), "config", "left")
    secs = (F.unix_micros("_t1") - F.unix_micros("_t0")) / F.lit(1e6)
    base = {
        "config": F.col("config"), "requests": F.col("requests"), "failures": F.col("failures"),
        "failure_pct": 100.0 * F.col("failures") / F.col("requests"),
        "rps": F.when(secs > 0, F.col("requests") / secs),
        "p50": round_half_up(F.col("_q")[0], 2), "p95": round_half_up(F.col("_q")[1], 2),
        "p99": round_half_up(F.col("_q")[2], 2),
        "within": round_half_up(F.col("_q")[1], 2) <= F.lit(sla_ms),
    }
    if with_mean:
        base["mean"] = round_half_up(F.col("_mean"), 2)
        base["max"] = round_half_up(F.col("_max"), 2)
    return agg, base


def sla_report(log: DataFrame, sla_ms: float = 50, slow_ms: float | None = None) -> DataFrame:
    """Requests, failures, throughput and tail latency per config against the SLA target."""
    agg, c = _sla_aggs(log, sla_ms, slow_ms, False)
    names = ("config", "requests", "failures", "failure_pct", "rps", "p50", "p95", "p99", "within")
    return agg.select(*[c[n].alias(n) for n in names])


def load_test_report(log: DataFrame, sla_ms: float = 50) -> DataFrame:
    """The SLA row plus mean and max latency of successful requests."""
    agg, c = _sla_aggs(log, sla_ms, None, True)
    names = ("config", "requests", "failures", "failure_pct", "rps", "mean", "p50", "p95", "p99", "max", "within")
    return agg.select(*[c[n].alias(n) for n in names])


def outcome(status: Column) -> Column:
    return F.when(status == 200, F.lit("ok")).when(status == 500, F.lit("error")).otherwise(F.lit("rejected"))


def traffic_counters(log: DataFrame) -> DataFrame:
    """Requests per UTC minute, outcome and path."""
    return (log.select(F.date_trunc("minute", "received_at").alias("window_start"),
                       outcome(F.col("status_code")).alias("outcome"), "path")
            .groupBy("window_start", "outcome", "path").agg(F.count(F.lit(1)).alias("requests")))


def _last_minutes(log: DataFrame, minutes: int = 5, **counts: Column) -> DataFrame:
    """For each whole minute m, the ``counts`` over requests with m - ``minutes`` < received_at <= m.

    Requests are counted by the minute they end in, and these few counts added up.
    """
    ended = F.timestamp_seconds(F.ceil(F.unix_micros("received_at") / F.lit(60_000_000)) * 60)
    each = log.groupBy(ended.alias("ended")).agg(*[c.alias(n) for n, c in counts.items()])
    later = F.transform(F.sequence(F.lit(0), F.lit(minutes - 1)), lambda k: F.col("ended") + F.make_dt_interval(F.lit(0), F.lit(0), k))
    return each.select(F.explode(later).alias("minute"), *counts).groupBy("minute").agg(*[F.sum(n).alias(n) for n in counts])


def bucket_index(x: Column, bounds=LATENCY_BOUNDS_MS) -> Column:
    """Index of the first bound with x <= bound (len(bounds) for the +inf bucket)."""
    return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: x > b))


def rolling_p95(log: DataFrame, q: float = 0.95, bounds=LATENCY_BOUNDS_MS) -> DataFrame:
    """Each minute, the q-quantile of score time over the last five minutes from histogram buckets."""
    nb = len(bounds) + 1
    t = log.select("received_at", bucket_index(score_time(log), bounds).alias("b")).where(score_time(log).isNotNull())
    per_min = _last_minutes(t, **{f"b{i}": F.count_if(F.col("b") == i) for i in range(nb)})
    counts = F.array(*[F.col(f"b{i}") for i in range(nb)])
    cum = F.transform(F.sequence(F.lit(1), F.lit(nb)),
                      lambda k: F.aggregate(F.slice(counts, 1, k), F.lit(0).cast("long"), lambda a, x: a + x))
    lows = F.array(F.lit(0.0), *[F.lit(float(b)) for b in bounds])
    ups = F.array(*[F.lit(float(b)) for b in bounds], F.lit(float("inf")))
    staged = per_min.select("minute", cum.alias("cum"))
    n = F.col("cum")[nb - 1]
    rank = F.lit(q) * n
    idx = F.array_position(F.transform("cum", lambda c: c >= rank), True)  # 1-based
    c_i = F.element_at("cum", idx.cast("int"))
    c_prev = F.when(idx > 1, F.element_at("cum", (idx - 1).cast("int"))).otherwise(F.lit(0))
    lo, up = F.element_at(lows, idx.cast("int")), F.element_at(ups, idx.cast("int"))
    value = F.when(idx == nb, F.lit(float(bounds[-1]))).otherwise(
        lo + (up - lo) * (rank - c_prev) / (c_i - c_prev))
    return staged.where(n > 0).select("minute", n.cast("long").alias("n"), value.alias("p95_ms"))


def rolling_error_rate(log: DataFrame) -> DataFrame:
    """Each minute, failed share of scored requests (200 and 500) over the last five minutes."""
    counted = log.where(F.col("status_code").isin(200, 500))
    per = _last_minutes(counted, requests=F.count(F.lit(1)), errors=F.count_if(F.col("status_code") == 500))
    return per.select("minute", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"))


# Alert rules: (name, series, threshold, minutes the condition must hold).
ALERT_RULES = (
    ("latency_high", "p95_ms", 50.0, 2),
    ("latency_critical", "p95_ms", 100.0, 1),
    ("error_rate_high", "error_rate", 0.01, 2),
)


def sustained_alerts(p95: DataFrame, errors: DataFrame, rules=ALERT_RULES) -> DataFrame:
    """Firings of rules whose condition held for a run of consecutive minutes at least as long as required.

    Per-minute series are already aggregates (one row per minute), so a
    gaps-and-islands window per rule stays small however large the log is.
    """
    series = {"p95_ms": p95.select("minute", F.col("p95_ms").alias("v")),
              "error_rate": errors.select("minute", F.col("error_rate").alias("v"))}
    parts = []
    for name, col, thr, dur in rules:
        on = series[col].where(F.col("v") > F.lit(thr)).select(F.lit(name).alias("alert"), "minute")
        parts.append(on.withColumn("_dur", F.lit(dur)))
    on = parts[0]
    for p in parts[1:]:
        on = on.unionByName(p)
    m = (F.unix_micros("minute") / F.lit(60_000_000)).cast("long")
    w = Window.partitionBy("alert").orderBy("minute")
    islands = on.withColumn("_isl", m - F.row_number().over(w))
    runs = islands.groupBy("alert", "_isl").agg(F.min("minute").alias("s"), F.max("minute").alias("e"),
                                                 F.first("_dur").alias("dur"))
    fired = F.col("s") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("dur"))
    return runs.where(fired <= F.col("e")).select(
        "alert", fired.alias("fired_at"), (F.col("e") + F.expr("INTERVAL 1 MINUTE")).alias("resolved_at"))
