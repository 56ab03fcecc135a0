"""Alarms on the model itself: many drifted features, or a spike in the share of flagged transactions.

A measure holds from one reading to the next, so runs are found from the readings
alone, however long the time between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.constants import FEATURE_NAMES
from riskloom.operators.drift import categorical_by_window, drift_by_window
from riskloom.operators.feature_store import ts_lit

# Alarm rules: (name, measure, threshold, minutes it must stay above).
HEALTH_RULES = (
    ("drift_high", "drift_share", 0.30, 10),
    ("drift_critical", "drift_share", 0.40, 5),
    ("flag_rate_high", "flag_rate", 0.15, 5),
)


def drift_readings(base_rows: DataFrame, rows: DataFrame, start, end) -> DataFrame:
    """The share of drifted features in each hour of traffic that ends on a quarter hour in (start, end]."""
    hour = F.expr("INTERVAL 1 HOUR")
    cur = rows.where((F.col("timestamp") >= ts_lit(start) - hour) & (F.col("timestamp") < ts_lit(end)))
    flags = (drift_by_window(base_rows, cur).select("window_start", "feature", "drifted")
             .unionByName(categorical_by_window(base_rows, cur)))
    drifted = flags.groupBy("window_start").agg(F.count_if("drifted").alias("n"))
    seen = cur.select(F.window("timestamp", "60 minutes", "15 minutes")["start"].alias("window_start")).distinct()
    minute = F.col("window_start") + hour
    return (seen.join(drifted, "window_start", "left")
            .select(F.lit("drift_share").alias("measure"), F.lit("all").alias("model_version"), minute.alias("minute"),
                    (F.coalesce("n", F.lit(0)) / len(FEATURE_NAMES)).alias("value"))
            .where((F.col("minute") > ts_lit(start)) & (F.col("minute") <= ts_lit(end))))


def flag_rate_readings(rates: DataFrame) -> DataFrame:
    """Each model version's running flag rate at the end of every minute with scorings."""
    minute = F.timestamp_seconds(F.ceil(F.unix_micros("scored_at") / F.lit(60_000_000)) * 60)
    return (rates.groupBy("model_version", minute.alias("minute"))
            .agg(F.max_by("flag_rate_ema", F.struct("scored_at", "event_id")).alias("value"))
            .select(F.lit("flag_rate").alias("measure"), "model_version", "minute", "value"))


def held_alerts(readings: DataFrame, start, end, rules=HEALTH_RULES) -> DataFrame:
    """When each rule fired in the minutes of (start, end], from (measure, model_version, minute, value).

    An alarm fires once its rule has held for the rule's minutes.  It is resolved in
    the first minute without, or not yet (null) if the rule still holds at ``end``.
    """
    minute = F.expr("INTERVAL 1 MINUTE")
    first, after = ts_lit(start) + minute, ts_lit(end) + minute
    following = F.lead("minute").over(Window.partitionBy("measure", "model_version").orderBy("minute"))
    spans = readings.select("*", F.greatest("minute", first).alias("since"),
                            F.least(F.coalesce(following, after), after).alias("until")).where("since < until")
    listed = F.explode(F.array(*[F.struct(F.lit(a).alias("alert"), F.lit(m).alias("of"), F.lit(t).alias("above"),
                                          F.lit(n).alias("minutes")) for a, m, t, n in rules]))
    judged = spans.select("*", listed.alias("r")).select("*", "r.*").where("of = measure")
    upto = Window.partitionBy("alert", "model_version").orderBy("minute")
    runs = (judged.withColumn("run", F.sum(F.when(F.col("value") > F.col("above"), 0).otherwise(1)).over(upto))
            .where("value > above").groupBy("alert", "model_version", "run", "minutes")
            .agg(F.min("since").alias("since"), F.max("until").alias("until")))
    fired = F.col("since") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("minutes"))
    return runs.where(fired < F.col("until")).select(
        "alert", "model_version", fired.alias("fired_at"), F.when(F.col("until") < after, F.col("until")).alias("resolved_at"))
