"""Event-time windows over epoch-millisecond columns.

Sliding windows are computed in two steps: rows are first aggregated into
panes (the greatest common divisor of size and slide), and only the pane
aggregates are copied into the windows that contain them. Each input row is
therefore shuffled once per pane, not once per window, and a hot key costs one
partial-aggregation row per pane and task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_UNITS_MS = {
    "ms": 1, "milli": 1, "millis": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "secs": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "mins": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}

MAX_TIMESTAMP_MS = (2**63 - 1) // 1000

# Rows of windows that one task makes, and the length of a block of windows in window sizes: at most
# one pane in so many lies in two blocks.
TASK_ROWS, BLOCK_SIZES = 500_000, 16


def parse_duration_ms(value: str | int) -> int:
    """'10 seconds', '5 minutes', '1 hour', '2 days', '100 ms' or an int of ms -> ms."""
    if isinstance(value, int):
        return value
    number, unit = value.strip().split(None, 1)
    return int(float(number) * _UNITS_MS[unit.strip().lower()])


def window_index_range(ts_ms: Column, size_ms: int, slide_ms: int, offset_ms: int = 0) -> tuple[Column, Column]:
    """First and last k such that window [offset + k*slide, + size) holds ``ts_ms``."""
    shifted = ts_ms - F.lit(offset_ms)
    hi = F.floor(shifted / F.lit(slide_ms)).cast("long")
    lo = F.floor((shifted - F.lit(size_ms)) / F.lit(slide_ms)).cast("long") + F.lit(1)
    return lo, hi


def window_starts(ts_ms: Column, size_ms: int, slide_ms: int, offset_ms: int = 0) -> Column:
    """Array of the starts (ms) of every window [start, start + size) holding ``ts_ms``.

    Starts lie on ``offset + k * slide``.
    """
    lo, hi = window_index_range(ts_ms, size_ms, slide_ms, offset_ms)
    return F.transform(F.sequence(lo, hi), lambda k: k * F.lit(slide_ms) + F.lit(offset_ms))


def ms_to_ts(col: Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL if there is none so far off."""
    return F.when(col.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(col))


def s_to_ts(col: Column) -> Column:
    """Epoch seconds to a timestamp; NULL if there is none so far off."""
    return F.when(col.between(-(MAX_TIMESTAMP_MS // 1000), MAX_TIMESTAMP_MS // 1000), F.timestamp_seconds(col))


def window_tasks(rows: int, size_ms: int, slide_ms: int) -> int:
    """Tasks for the windows of ``rows`` rows, so that each task makes about ``TASK_ROWS`` rows of windows at most."""
    return max(1, math.ceil(rows * max(1, size_ms / slide_ms) / TASK_ROWS))


def pane_aggregate(
    df: DataFrame,
    ts_ms: str,
    keys: list[str],
    size_ms: int,
    slide_ms: int,
    partial: dict[str, Column],
    final: dict[str, Column],
    offset_ms: int = 0,
    each: tuple[str, ...] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Sliding-window aggregate through pane pre-aggregation.

    ``partial`` are mergeable aggregates computed per (pane, keys); ``final``
    combine them per (window, keys) and may only refer to the partial names.
    Returns ``window_start_ms``, ``window_end_ms``, keys and the final columns.

    With ``each`` (further columns, such as a user), partials are computed per
    (pane, keys, each), and ``final`` may also refer to ``is_first``: true in the
    first of the partials that a value of ``each`` has in the window.

    With ``tasks``, panes are dealt to that many tasks by keys and block of time,
    and each task makes the windows of its blocks: panes are shuffled, not their
    copies. See :func:`window_tasks`.
    """
    pane = math.gcd(size_ms, slide_ms)
    pane_offset = offset_ms % pane
    panes = (
        df.withColumn("_pane", F.floor((F.col(ts_ms) - F.lit(pane_offset)) / F.lit(pane)).cast("long") * F.lit(pane) + F.lit(pane_offset))
        .groupBy("_pane", *keys, *each)
        .agg(*[c.alias(n) for n, c in partial.items()])
    )
    lo, hi = window_index_range(F.col("_pane"), size_ms, slide_ms, offset_ms)
    if slide_ms > size_ms:  # some panes lie between two windows
        panes = panes.where(lo <= hi)
    block: list[str] = []
    if tasks:
        block = ["_block"]
        length = F.lit(BLOCK_SIZES * math.ceil(size_ms / slide_ms)).cast("long")
        panes = panes.withColumn("_block", F.explode(F.sequence(lo - F.pmod(lo, length), hi - F.pmod(hi, length), length)))
        panes = panes.repartition(tasks, "_block", *keys)
        lo, hi = F.greatest(lo, F.col("_block")), F.least(hi, F.col("_block") + length - 1)
    values = list(partial)
    if each:
        before = F.lag(hi).over(Window.partitionBy(*block, *keys, *each).orderBy("_pane"))
        panes = panes.withColumn("_before", before)
        values.append("_before")
    # Explode plain integers and compute starts in a projection: keeps the copy step in generated code.
    windows = panes.select(F.explode(F.sequence(lo, hi)).alias("_k"), *block, *keys, *values).select(
        (F.col("_k") * F.lit(slide_ms) + F.lit(offset_ms)).alias("window_start_ms"), *block, *keys, *partial.keys(),
        *([F.coalesce(F.col("_before") < F.col("_k"), F.lit(True)).alias("is_first")] if each else []),
    )
    return (
        windows.groupBy(*block, "window_start_ms", *keys)
        .agg(*[c.alias(n) for n, c in final.items()])
        .drop(*block)
        .withColumn("window_end_ms", F.try_add("window_start_ms", F.lit(size_ms)))
    )


def tumbling_aggregate(df: DataFrame, ts_ms: str, keys: list[str], size_ms: int, aggs: dict[str, Column]) -> DataFrame:
    """Keyed aggregate per fixed window [start, start + size) aligned to the epoch."""
    return (
        df.withColumn("window_start_ms", F.try_multiply(F.floor(F.col(ts_ms) / F.lit(size_ms)).cast("long"), F.lit(size_ms)))
        .groupBy("window_start_ms", *keys)
        .agg(*[c.alias(n) for n, c in aggs.items()])
        .withColumn("window_end_ms", F.try_add("window_start_ms", F.lit(size_ms)))
    )
