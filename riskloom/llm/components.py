"""Connected components of links too many for one machine.

Each link joins two nodes.  In turn, every node hands its larger neighbours, then
its smaller ones, to the smallest node it knows, until each component is a star
around its smallest node.  Only links move, a node's smallest neighbour is found by
a pre-aggregated minimum, and each turn is written to the shared folder.  The number
of tasks follows the number of links, as every task of every turn leaves files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpointed

LINKS_PER_TASK = 10_000


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` (a, b) but the roots."""
    def hand_over(pairs: DataFrame) -> DataFrame:
        """From (node, neighbour): each neighbour and the node itself linked to the node's smallest."""
        least = pairs.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("least"))
        joined = pairs.join(least, "node")
        return joined.select(F.col("neighbour").alias("node"), F.col("least").alias("root")).coalesce(tasks)

    larger = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    now = checkpointed(links.where("a <> b").select(*larger).distinct())
    tasks = 1 + now.count() // LINKS_PER_TASK
    now = now.coalesce(tasks)
    state = None
    while True:
        both = now.select("node", F.col("root").alias("neighbour")).unionByName(
            now.select(F.col("root").alias("node"), F.col("node").alias("neighbour")))
        large = hand_over(both).where("node > root").distinct().coalesce(tasks)
        small = hand_over(large.select("node", F.col("root").alias("neighbour")))
        least = large.groupBy("node").agg(F.min("root").alias("root")).coalesce(tasks)
        now = checkpointed(small.where("node > root").unionByName(least).distinct().coalesce(tasks))
        row = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return now
        state = tuple(row)
