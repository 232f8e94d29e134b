"""Relational database output through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 200,
                connections: int | None = None) -> None:
    """Append rows to ``table`` in batched inserts of ``batch_size`` rows.

    ``connections`` caps the number of parallel writers (partitions are
    coalesced to it). Inside ``foreachBatch`` combine with a commit log
    (:mod:`tidemark.sinks.tables`) to skip replayed micro-batches.
    """
    out = df.coalesce(connections) if connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
