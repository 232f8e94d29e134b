"""Parquet tables that take each micro-batch once.

A table is a folder with data files and a commit log, ``_log/``. A commit first writes
its files and then adds one log file that names them, so readers see all of a batch or
nothing, and a batch replayed after a failure finds its id in the log and is skipped.
The same log file can hold the offsets up to which the batch has read its topics.

* ``append_once`` adds rows and touches nothing else.
* ``merge_once`` keeps rows in buckets by key and rewrites only the buckets of the
  keys that a batch holds.
* ``apply_once`` replaces the whole table, for small ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: ``bucket`` is null for rows that stay for ever, WHOLE for the one bucket of a replaced table. ``folder`` is null if nothing is left.
LOG_SCHEMA = "version bigint, batch_id bigint, bucket int, folder string, topic string, partition int, next_offset bigint"
WHOLE = -1

# Folders that this process wrote and later commits replaced, by table: those of the last commit may still be read.
_written: dict[str, set[str]] = {}
_replaced: dict[str, list[str]] = {}


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/_log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # any other error must not pass for an empty table
            raise
        return None


def applied(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether micro-batch ``batch_id`` was already applied to the table at ``path``."""
    log = _log(spark, path)
    return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the last commit, or None if there is none."""
    log = _log(spark, path)
    return None if log is None else log.agg(F.max("version")).first()[0]


def _folders(spark: SparkSession, path: str) -> dict[int | str, str]:
    """Folders that make up the table: one for each bucket, and those of appended rows."""
    log = _log(spark, path)
    if log is None:
        return {}
    last = log.where("topic is null").groupBy("bucket", F.when(F.col("bucket").isNull(), F.col("folder")).alias("own")).agg(F.max_by("folder", "version").alias("folder"))
    return {r.folder if r.bucket is None else r.bucket: r.folder for r in last.where("folder is not null").collect()}


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The table after its last commit, or None when it has no rows yet."""
    folders = _folders(spark, path)
    return spark.read.parquet(*folders.values()) if folders else None


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Next offset to read of every ``topic`` and ``partition``, as saved with the batches."""
    log = _log(spark, path)
    if log is None:
        return spark.createDataFrame([], "topic string, partition int, next_offset bigint")
    return log.where("topic is not null").groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def _commit(spark: SparkSession, path: str, batch_id: int, folders: dict[int | None, str | None], offsets: DataFrame | None) -> None:
    """Add one log file that puts ``folders`` in the place of their buckets' earlier ones."""
    before = _folders(spark, path)
    version = (current_version(spark, path) or 0) + 1
    rows = spark.createDataFrame([(version, int(batch_id), bucket, folder, None, None, None) for bucket, folder in folders.items()], LOG_SCHEMA)
    if offsets is not None:
        rows = rows.unionByName(offsets.select(F.lit(version).cast("long").alias("version"), F.lit(int(batch_id)).cast("long").alias("batch_id"),
                                               "topic", "partition", "next_offset"), allowMissingColumns=True)
    rows.coalesce(1).write.mode("append").parquet(f"{path}/_log")
    made = _written.setdefault(path, set())
    made.update(folder for folder in folders.values() if folder)
    for folder in _replaced.pop(path, []):
        _file_system(spark, folder).delete(spark._jvm.org.apache.hadoop.fs.Path(folder), True)
        made.discard(folder)
    _replaced[path] = [before[bucket] for bucket in folders if bucket in before and before[bucket] in made]


def _file_system(spark: SparkSession, folder: str):
    return spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())


def append_once(spark: SparkSession, path: str, batch_id: int, rows: DataFrame, offsets: DataFrame | None = None) -> bool:
    """Add ``rows`` to the table, and save ``offsets`` (``topic``, ``partition``, ``next_offset``) with them. Skipped on replay."""
    if applied(spark, path, batch_id):
        return False
    folder = f"{path}/data/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _commit(spark, path, batch_id, {None: folder}, offsets)
    return True


def apply_once(spark: SparkSession, path: str, batch_id: int, build: Callable[[DataFrame | None], DataFrame]) -> bool:
    """Replace the table by ``build(current)``. Skipped on replay."""
    if applied(spark, path, batch_id):
        return False
    folder = f"{path}/data/{uuid.uuid4().hex}"
    build(read_current(spark, path)).write.parquet(folder)
    _commit(spark, path, batch_id, {WHOLE: folder}, None)
    return True


def merge_once(spark: SparkSession, path: str, batch_id: int, batch: DataFrame, keys: list[str],
               merge: Callable[[DataFrame | None], DataFrame], buckets: int = 64) -> bool:
    """Merge ``batch`` into the table by ``keys``. Skipped on replay.

    Rows lie in ``buckets`` by the hash of their keys. ``merge`` gets the current rows
    of the buckets that the batch touches and returns what these are to hold; others
    keep their files. Keys and number of buckets must stay the same for a table.
    """
    if applied(spark, path, batch_id):
        return False
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    before, touched = _folders(spark, path), [r[0] for r in batch.select(number).distinct().collect()]
    known = [before[bucket] for bucket in touched if bucket in before]
    if not touched:
        empty = None if before else f"{path}/data/{uuid.uuid4().hex}"
        if empty:  # keeps the columns
            batch.write.parquet(empty)
        _commit(spark, path, batch_id, {None: empty}, None)
        return True
    folder = f"{path}/data/{uuid.uuid4().hex}"
    rows = merge(spark.read.parquet(*known) if known else None).withColumn("bucket_no", number)
    rows.repartition("bucket_no").write.partitionBy("bucket_no").parquet(folder)
    parts = {bucket: f"{folder}/bucket_no={bucket}" for bucket in touched}
    files = _file_system(spark, folder)
    _commit(spark, path, batch_id, {bucket: part if files.exists(spark._jvm.org.apache.hadoop.fs.Path(part)) else None for bucket, part in parts.items()}, None)
    return True


def upsert(batch: DataFrame, current: DataFrame | None, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace rows of ``current`` with equal ``keys`` (NULL equals NULL); others stay."""
    if current is None:
        return batch
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = current.join(batch, cond, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def add_to_totals(batch: DataFrame, current: DataFrame | None, keys: list[str], value: str) -> DataFrame:
    """Additive merge: totals of ``current`` plus the batch's sums, per key (NULL equals NULL)."""
    if current is None:
        return batch
    both = current.select(*keys, value).unionByName(batch.select(*keys, value))
    return both.groupBy(*keys).agg(F.sum(value).alias(value))


def write_kv_hash(df: DataFrame, key: F.Column, field: F.Column, value: F.Column) -> DataFrame:
    """Key-value hash layout ``(key, field, value)``; the last value per (key, field) wins on upsert."""
    return df.select(key.alias("key"), field.alias("field"), value.cast("string").alias("value"))


def write_kv_set(df: DataFrame, key: F.Column, member: F.Column) -> DataFrame:
    """Key-value set layout ``(key, member)``; adding a member twice changes nothing."""
    return df.select(key.alias("key"), member.alias("member")).distinct()


def append_evolving(spark: SparkSession, batch: DataFrame, path: str, rows_per_file: int = 2_000_000) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path``, creating it when missing.

    New text columns of the batch are added to the table: files written
    earlier simply lack them and read back as NULL (schema merging on read).
    The number of files follows the size of the batch. Returns the table.
    """
    batch.hint("rebalance").write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
