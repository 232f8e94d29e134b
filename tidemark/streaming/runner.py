"""Starting streams with checkpoints, and replaying message tables as file streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import MESSAGE_SCHEMA


def run_stream(
    df: DataFrame,
    checkpoint: str,
    mode: str = "append",
    sink: str | None = None,
    path: str | None = None,
    table: str | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with a checkpoint so that a restart resumes without loss or double counting.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``).
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    if foreach_batch is not None:
        return w.foreachBatch(foreach_batch).start()
    if table is not None:
        return w.toTable(table)
    if sink is not None:
        w = w.format(sink)
    return w.start(path) if path else w.start()


def read_topics(spark: SparkSession, servers: str, topics: list[str], start: str = "latest",
                max_per_trigger: int | None = None) -> DataFrame:
    """Messages of Kafka topics (the Kafka connector must be on the classpath)."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("subscribe", ",".join(topics)).option("startingOffsets", start))
    if max_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_per_trigger)
    return r.load()


def read_message_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """A folder of Parquet files with the topic's columns, read as a stream (one or more files per batch)."""
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
