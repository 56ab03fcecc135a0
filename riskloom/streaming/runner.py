"""Running streaming jobs to a checkpointed sink."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table read as a stream (file source), with the table's own schema.

    ``path`` is a folder of Parquet files, or a single ``<folder>/<name>.parquet``
    file, which is watched through its folder with a file-name filter.
    """
    import os
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if path.endswith(".parquet") and ("://" in path and not path.startswith("file:") or os.path.isfile(local)):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_sink(df: DataFrame, sink: str, checkpoint: str, output_mode: str = "append",
                available_now: bool = True, processing_time: str = "10 seconds",
                partition_by: list[str] | None = None, query_name: str | None = None):
    """Start a streaming write to a Parquet sink (exactly once with the file sink) and, in
    available-now mode, wait until all input present at start is processed."""
    w = (df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode(output_mode))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


class Written:
    """What earlier batches wrote to a sink partitioned by date, read by the dates that are asked for."""

    START = "1970-01-01"  # an empty part, so that a sink without the dates asked for can be read as well

    def __init__(self, spark: SparkSession, sink: str, date_col: str, number: int):
        self.spark, self.sink, self.date_col, self.number = spark, sink, date_col, number

    def on(self, dates: Iterable[date]) -> DataFrame | None:
        """Rows of the ``dates``; only their folders are listed and read.  None before the first batch is written."""
        if not self.number:
            return None
        wanted = ",".join([self.START, *sorted({d.isoformat() for d in dates if d})])
        rows = self.spark.read.option("basePath", self.sink).parquet(f"{self.sink}/{self.date_col}={{{wanted}}}")
        return rows.where(F.col("batch") < self.number)

    def since(self, day: date) -> DataFrame:
        """Rows of ``day`` and all later dates."""
        rows = self.spark.read.parquet(self.sink)
        return rows.where((F.col(self.date_col) >= F.lit(day)) & (F.col("batch") < self.number))


def start_batches(stream: DataFrame, sink: str, checkpoint: str, make: Callable[[DataFrame, Written], DataFrame],
                  date_col: str, aside: Callable[[DataFrame, int], None] | None = None, every: str | None = None) -> StreamingQuery:
    """Write ``make(new rows, what was written before)`` of each micro-batch to ``sink``, by date and batch.

    Nothing waits for a watermark, so input that ends, lags or comes late is not
    lost.  A batch repeated after a stop replaces its own parts, and sees only those
    before it.  ``aside`` may write something else about the same rows.  With
    ``every`` (such as "10 seconds") the query goes on at that interval until it is
    stopped; without, it ends when it has read all input present at its start.
    """
    spark = stream.sparkSession

    def write(rows: DataFrame, number: int) -> None:
        rows.persist()
        try:
            made = make(rows, Written(spark, sink, date_col, number)).withColumn("batch", F.lit(number))
            if not number:
                made.limit(0).drop(date_col, "batch").write.mode("overwrite").parquet(f"{sink}/{date_col}={Written.START}/batch=-1")
            # Each date in few files, however many tasks made its rows; a large date is still shared between tasks.
            (made.hint("rebalance", date_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col, "batch").parquet(sink))
            if aside:
                aside(rows, number)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_in_batches(stream: DataFrame, sink: str, checkpoint: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``make(new rows)`` of each micro-batch to its own part of ``sink``, and return all of it.

    A batch repeated after a stop replaces its own part.  Ends when the input present at its start is read.
    """
    def write(rows: DataFrame, number: int) -> None:
        make(rows).write.mode("overwrite").parquet(f"{sink}/batch={number}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.parquet(sink)
