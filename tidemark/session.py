"""Session settings, table loading and output locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. They are runtime SQL settings, so they can be
# applied to a session that someone else built.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Largest dimension table (in rows) that a job will broadcast. Sides above the
# bound are joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 2_000_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect (UTC time, AQE, RocksDB state)."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings of a running session stay as they are
                pass
    return spark


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``, or the session's checkpoint folder, or else
    a folder in the warehouse, which all executors share as well.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_dir` for one job run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counted with a capped scan)."""
    return df.limit(limit + 1).count() <= limit
