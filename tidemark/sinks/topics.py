"""Topic output: Kafka when a broker is configured, otherwise a folder of message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_topic(df: DataFrame, topic: str, servers: str | None = None, path: str | None = None) -> None:
    """Publish rows with ``key`` and ``value`` text columns to ``topic``.

    With ``servers`` the rows go to Kafka (the connector must be on the
    classpath); with ``path`` they are appended as JSON message files under
    ``path/topic=<topic>``, which a file-stream reader can replay. Keys are
    stable, so a consumer keeping the last message per key can remove repeats
    after a retried write.
    """
    if servers:
        (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    if path is None:
        raise ValueError("either servers or path is required")
    df.select("key", "value").write.mode("append").json(f"{path}/topic={topic}")


def read_topic_files(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Messages written by :func:`write_topic` to a folder."""
    return spark.read.schema("key string, value string").json(f"{path}/topic={topic}")
