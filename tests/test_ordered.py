"""Running totals and averages against plain definitions, with many ranges and shuffled rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.ordered import percentiles, running_ema, running_sums


@pytest.fixture(scope="module")
def shuffled(spark):
    return (spark.range(200_000, numPartitions=7)
            .select("id", F.when(F.col("id") % 3 > 0, F.lit("a")).when(F.col("id") % 2 == 0, F.lit("b")).alias("g"),
                    (F.xxhash64("id") % 1000).cast("double").alias("score"), (F.col("id") % 7).alias("v"))
            .orderBy(F.xxhash64("id")))


@pytest.mark.parametrize("ranges", [1, 5, 64])
def test_running_sums_equal_plain_cumulative_sums(shuffled, ranges):
    out = running_sums(shuffled, ["g"], [-F.col("score"), F.col("id")], ["v"], ranges).toPandas()
    assert len(out) == 200_000
    out = out.sort_values(["score", "id"], ascending=[False, True])
    assert (out.groupby("g", dropna=False)["v"].cumsum() == out["cum_v"]).all()


def test_running_sums_without_groups_and_without_rows(shuffled):
    out = running_sums(shuffled, [], [F.col("id")], ["v"], 9).toPandas().sort_values("id")
    assert (out["v"].cumsum() == out["cum_v"]).all()
    assert running_sums(shuffled.where("id < 0"), ["g"], [F.col("id")], ["v"], 9).count() == 0


def test_running_ema_equals_the_recurrence(shuffled):
    rows = shuffled.where("id < 20000")
    out = running_ema(rows, ["g"], [F.col("id")], "v", 0.1, "r", 11).toPandas().sort_values("id")
    for _, group in out.groupby("g", dropna=False):
        r, expected = 0.0, []
        for v in group["v"]:
            r = 0.1 * v + 0.9 * r
            expected.append(r)
        assert np.allclose(group["r"], expected, atol=1e-9)


def test_percentiles_equal_interpolated_ranks(spark):
    import random

    import numpy as np
    choose = random.Random(4)
    groups = {"ties": [float(choose.randrange(-3, 4)) for _ in range(300)], "one": [7.25], "two": [-1e9, 2e-9],
              "spread": [choose.lognormvariate(0, 8) * choose.choice([-1, 1]) for _ in range(500)], "none": [None, None]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double").repartition(5)
    asked = [0.0, 0.1, 0.5, 0.95, 0.999, 1.0]
    found = {r["g"]: r["q"] for r in percentiles(df, ["g"], "v", asked).collect()}
    groups.pop("none")
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        np.testing.assert_allclose(found[g], np.quantile(values, asked), rtol=1e-9)
    whole = percentiles(df, [], "v", [0.5]).first()["q"]
    assert abs(whole[0] - np.median([v for vs in groups.values() for v in vs])) < 1e-12
