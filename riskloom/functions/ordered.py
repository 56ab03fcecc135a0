"""Running totals and averages in a global order without gathering a group into one task.

A window partitioned by a group key sends each group to a single task; with
few, large groups (a model version, a class, a configuration) that is no
longer parallel.  Here the rows are cut into consecutive ranges first.  The
borders of the ranges are values, fixed before any plan uses them, and each row
carries the number of its range as a column.  So every branch of a plan, and
every repeated task, sees the same ranges.  A window then runs inside each
(group, range), and the totals of the group's earlier ranges are added.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import checkpointed

SAMPLES_PER_RANGE = 30


def range_borders(df: DataFrame, keys: list[str], ranges: int) -> list[tuple]:
    """Up to ``ranges - 1`` ascending values of ``keys`` that cut ``df`` into about equal ranges.

    The borders come from a random sample of bounded size.  They set how even
    the ranges are, never which rows a result holds.
    """
    sample = df.select(*keys).orderBy(F.rand(7)).limit(ranges * SAMPLES_PER_RANGE)
    rows = [tuple(r) for r in sample.orderBy(*keys).collect()]
    picked = [rows[i * len(rows) // ranges] for i in range(1, ranges)] if rows else []
    return list(dict.fromkeys(picked))


def range_number(df: DataFrame, keys: list[str], borders: list[tuple]) -> Column:
    """How many borders are less than or equal to the row's keys, found by binary search."""
    if not borders:
        return F.lit(0)
    kinds = [df.schema[k].dataType for k in keys]
    names = [f"k{i}" for i in range(len(keys))]
    table = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, t, n in zip(b, kinds, names)]) for b in borders])
    row = F.struct(*[F.col(k).alias(n) for k, n in zip(keys, names)])
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]

    def step(found: Column, size: Column) -> Column:
        at = found + size
        return F.when((at <= len(borders)) & (F.try_element_at(table, at) <= row), at).otherwise(found)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)


def in_ranges(df: DataFrame, group_cols: list[str], order: list[Column],
              ranges: int | None = None) -> tuple[DataFrame, list[str]]:
    """``df`` with its order columns ``_o0``, ``_o1`` ... and the number of its range, ``_range``.

    The input is written to the session's checkpoint folder once, as it is read
    for the borders, for the totals and for the result.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_o{i}" for i in range(len(order))]
    staged = checkpointed(df.select("*", *[o.alias(nm) for o, nm in zip(order, names)]))
    keys = [*group_cols, *names]
    return staged.withColumn("_range", range_number(staged, keys, range_borders(staged, keys, n))), names


def _same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"_r_{c}"])
    return cond


def running_sums(df: DataFrame, group_cols: list[str], order: list[Column], sum_cols: list[str],
                 ranges: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the same group up to and including this row.

    ``order`` must make rows of a group totally ordered (add a unique column to
    break ties).  Nulls count as zero; whole numbers are summed exactly.
    """
    ranged, names = in_ranges(df, group_cols, order, ranges)
    keys = [*group_cols, "_range"]
    value = {c: F.coalesce(F.col(c), F.lit(0)) for c in sum_cols}
    upto = Window.partitionBy(*keys).orderBy(*names).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(value[c]).over(upto).alias(f"_s_{c}") for c in sum_cols])
    totals = ranged.groupBy(*keys).agg(*[F.sum(value[c]).alias(f"_t_{c}") for c in sum_cols])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                            *[F.coalesce(F.sum(f"_t_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}")
                              for c in sum_cols])
    return local.join(offsets, _same(local, offsets, keys)).select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_s_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}") for c in sum_cols])


def running_ema(df: DataFrame, group_cols: list[str], order: list[Column], value_col: str,
                alpha: float, out_col: str, ranges: int | None = None) -> DataFrame:
    """Exponential average r = alpha * value + (1 - alpha) * r per group in ``order``, from r = 0.

    Each range computes its own average from zero.  The average with which the
    group enters a range follows from the last averages of its earlier ranges,
    and adds ``(1 - alpha)^k`` of itself to the k-th row.
    """
    ranged, names = in_ranges(df, group_cols, order, ranges)
    decay = 1.0 - alpha
    keys = [*group_cols, "_range"]
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.DoubleType()),
                                                  T.StructField("_k", T.LongType())])

    def local_ema(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, r, k = None, 0.0, 0
        for pdf in batches:
            averages, places = [], []
            values = pdf[value_col].astype("float64").fillna(0.0)
            for *key, v in zip(*[pdf[c] for c in keys], values):
                if key != last:
                    last, r, k = key, 0.0, 0
                r, k = alpha * v + decay * r, k + 1
                averages.append(r)
                places.append(k)
            yield pdf.assign(_local=averages, _k=places)

    local = (ranged.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *names)
             .mapInPandas(local_ema, schema))
    ends = local.groupBy(*keys).agg(F.max_by("_local", "_k").alias("average"), F.max("_k").alias("rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    past = F.collect_list(F.struct("average", F.pow(F.lit(decay), F.col("rows")).alias("left"))).over(earlier)
    entering = ends.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           F.aggregate(past, F.lit(0.0), lambda r, x: x["average"] + x["left"] * r).alias("_enter"))
    return local.join(entering, _same(local, entering, keys)).select(
        *[local[c] for c in df.columns],
        (F.col("_local") + F.pow(F.lit(decay), F.col("_k")) * F.col("_enter")).alias(out_col))


def percentiles(df: DataFrame, group_cols: list[str], value_col: str, quantiles: list[float]) -> DataFrame:
    """Exact percentiles per group as ``q``, an array in the order of ``quantiles``, interpolated between neighbours.

    Values are counted in narrow bands of their size first.  That tells which band
    holds each rank, and only the values of these bands are then put in order, so no
    group's values meet in one task.  Nulls are left out, and so are groups without
    values; the columns of ``group_cols`` must not be null.
    """
    v = F.col("_v")
    size = F.floor(F.log2(F.abs(v)) * 256) + 300_000
    values = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(v.isNotNull())
              .withColumn("_band", F.when(v == 0, 0).when(v < 0, -size).otherwise(size)))
    bands = values.groupBy(*group_cols, "_band").agg(F.count(F.lit(1)).alias("_k"))
    group = Window.partitionBy(*group_cols)
    upto = group.orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    placed = bands.select("*", (F.sum("_k").over(upto) - F.col("_k")).alias("_before"), F.sum("_k").over(group).alias("_n"))
    places = [F.lit(q) * (F.col("_n") - 1) for q in quantiles]
    ranks = F.array(*[F.struct(F.lit(i).alias("i"), p.alias("at"), rank.cast("long").alias("rank"))
                      for i, p in enumerate(places) for rank in (F.floor(p), F.ceil(p))])
    wanted = placed.select(*group_cols, "_band", "_before", "_k", F.explode(ranks).alias("_r")).where(
        "_r.rank >= _before and _r.rank < _before + _k").select(*group_cols, "_band", "_r", (F.col("_r.rank") - F.col("_before")).alias("_at"))
    keys = [*group_cols, "_band"]
    near = values.join(F.broadcast(wanted.select(*keys).distinct()), keys).groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_k"))
    within = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ordered = near.withColumn("_upto", F.sum("_k").over(within))
    found = ordered.join(wanted, keys).where("_at < _upto and _at >= _upto - _k")

    def between(i: int) -> Column:
        part = F.col("_r.i") == i
        low, high = F.min(F.when(part, v)), F.max(F.when(part, v))
        at = F.max(F.when(part, F.col("_r.at")))
        return F.when(low == high, low).otherwise((F.ceil(at) - at) * low + (at - F.floor(at)) * high)

    return found.groupBy(*group_cols).agg(F.array(*[between(i) for i in range(len(quantiles))]).alias("q"))
