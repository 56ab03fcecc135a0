"""Cut a table into contiguous shards of nearly equal bytes.

Rows stand in the order of their ids.  Each range of rows sums its own bytes, the
totals of earlier ranges are added, and the row whose middle byte passes a k-th of
all bytes opens the next shard.  So a shard is off its share by one row at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ordered import running_sums
from riskloom.session import checkpointed


def byte_shards(docs: DataFrame, shards: int, row_bytes: int = 8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: the id column, size, text_crc32, shard (from 0) and slot (place in it, from 0).

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; a null text has none,
    and the checksum of an empty one.  Repeated rows stand side by side.  An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sizes = checkpointed(docs.select(F.col(id_col).alias("_id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                                     F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(1).alias("one")))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    order = [F.col("_id"), F.col("size"), F.col("text_crc32")]
    upto = running_sums(sizes, [], order, ["size", "one"])
    # Twice the middle byte, in whole numbers, over twice the total.
    middle = (2 * F.col("cum_size") - F.col("size")).cast("decimal(38,0)")
    placed = upto.withColumn("shard", F.floor(middle * shards / F.lit(2 * total).cast("decimal(38,0)")).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("cum_one").alias("_first"))
    return placed.join(firsts, "shard").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("cum_one") - F.col("_first")).alias("slot"))
