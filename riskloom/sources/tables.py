"""Readers for the stored tables a deployment works from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = (
    "txn_messages", "card_stats", "merchant_stats", "scored_events", "shadow_results",
    "fraud_labels", "threshold_feedback", "feedback_examples", "score_requests",
    "model_versions",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet`` with its own schema.

    Stored times are UTC, and so are the hours and days that jobs derive from
    them, whatever zone the caller's session had.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(base, name))


def open_table(spark: SparkSession, path: str, schema: StructType, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The table that jobs keep at ``path``, made empty if there is none yet."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def add_missing(rows: DataFrame, path: str, key: list[str], partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Append the rows whose key the table at ``path`` lacks, and return the whole table.

    A repeated run adds nothing, and one that was stopped half-way is completed.
    """
    spark = rows.sparkSession
    present = open_table(spark, path, rows.schema, partition_by).select(*key)
    (rows.join(present, key, "left_anti").select(*rows.columns)
     .write.mode("append").partitionBy(*partition_by).parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
