"""Ordered scans (running totals, sequence numbers, previous rows, watermarks).

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task, so a key holding a third of the data would hold a third of the work. The
scans here split each key's rows into chunks (a time bucket or a block of
arrival positions), work inside each chunk in parallel, and carry state across
chunks through a small table of per-chunk summaries: one row per key and chunk.
The chunk summaries are the only data ordered per key.

All functions take the chunk as a column expression so callers choose a bucket
that bounds the rows of one chunk (for example one hour of a sensor's readings).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on equal columns where NULL matches NULL; keeps one copy of each column."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def _orders(order: list) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running_total(
    df: DataFrame, keys: list[str], order: list, value: str, chunk: Column, out: str = "running_sum"
) -> DataFrame:
    """Sum of ``value`` over each key's rows up to and including this one, in ``order``.

    Exact for any chunk choice: a row's total is the sum over earlier chunks of
    its key plus the in-chunk running sum. ``order`` must sort rows of one key
    totally within a chunk (ties give rows equal totals only if they are equal).
    """
    d = df.withColumn(CHUNK, chunk)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order)).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.sum(value).over(in_chunk))
    totals = df.withColumn(CHUNK, chunk).groupBy(*keys, CHUNK).agg(F.sum(value).alias("_chunk_total"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, CHUNK, F.sum("_chunk_total").over(before).alias("_offset"))
    joined = _null_safe_join(d, offsets, keys + [CHUNK])
    return joined.withColumn(
        out, F.when(F.col(value).isNull() & F.col("_local").isNull(), F.col("_offset"))
        .otherwise(F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    ).drop("_local", "_offset", CHUNK)


def sequence_number(df: DataFrame, keys: list[str], order: list, chunk: Column, out: str = "seq") -> DataFrame:
    """1-based position of each row within its key under ``order`` (a total order)."""
    d = df.withColumn(CHUNK, chunk)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order))
    d = d.withColumn("_local", F.row_number().over(in_chunk))
    counts = df.withColumn(CHUNK, chunk).groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = _null_safe_join(d, offsets, keys + [CHUNK])
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop("_local", "_offset", CHUNK)


def previous_row(
    df: DataFrame, keys: list[str], order: list[str], cols: list[str], chunk: Column, prefix: str = "prev_"
) -> DataFrame:
    """Attach the columns of the previous row of the same key under ``order``.

    ``order`` holds column names sorted ascending; rows with equal order values
    must be interchangeable. The first row of a key gets NULLs, and
    ``<prefix>exists`` says whether a previous row exists.
    """
    d = df.withColumn(CHUNK, chunk)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(in_chunk))
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(in_chunk))
    order_struct = F.struct(*[F.col(o) for o in order])
    last = (
        df.withColumn(CHUNK, chunk)
        .groupBy(*keys, CHUNK)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_last"))
    )
    over_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    carried = last.select(
        *keys, CHUNK,
        F.lag("_last").over(over_chunks).alias("_carry"),
        F.lag(CHUNK).over(over_chunks).isNotNull().alias("_has_carry"),
    )
    joined = _null_safe_join(d, carried, keys + [CHUNK])
    first = F.col("_rn") == 1
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")))
    out = out.withColumn(f"{prefix}exists", F.when(first, F.col("_has_carry")).otherwise(F.lit(True)))
    return out.drop("_rn", "_carry", "_has_carry", CHUNK, *[f"_lag_{c}" for c in cols])


def running_max_before(
    df: DataFrame, order: list, value: str, chunk: Column, keys: list[str] | None = None, out: str = "max_before"
) -> DataFrame:
    """Largest ``value`` among strictly earlier rows (globally, or per key).

    Used for watermarks: the watermark before a row is the largest event time
    seen earlier in arrival order. Chunks are blocks of arrival positions; the
    per-chunk maxima form a small table that is scanned in order.
    """
    keys = keys or []
    d = df.withColumn(CHUNK, chunk)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(in_chunk))
    maxima = df.withColumn(CHUNK, chunk).groupBy(*keys, CHUNK).agg(F.max(value).alias("_chunk_max"))
    before = (Window.partitionBy(*keys) if keys else Window).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select(*keys, CHUNK, F.max("_chunk_max").over(before).alias("_prefix"))
    if keys:
        joined = _null_safe_join(d, prefix, keys + [CHUNK])
    else:
        joined = d.join(prefix, CHUNK)
    return joined.withColumn(out, F.greatest(F.col("_prefix"), F.col("_local"))).drop("_local", "_prefix", CHUNK)


def last_known(df: DataFrame, keys: list[str], order: list, value: str, chunk: Column, out: str) -> DataFrame:
    """The latest ``value`` that is not NULL among each key's rows up to and including this one, in ``order``."""
    d = df.withColumn(CHUNK, chunk)
    in_chunk = Window.partitionBy(*keys, CHUNK).orderBy(*_orders(order)).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.last(value, ignorenulls=True).over(in_chunk))
    ends = (df.withColumn(CHUNK, chunk).groupBy(*keys, CHUNK)
            .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*_orders(order)))).alias("_end")))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, CHUNK, F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    return _null_safe_join(d, carried, keys + [CHUNK]).withColumn(out, F.coalesce("_local", "_carry")).drop("_local", "_carry", CHUNK)
