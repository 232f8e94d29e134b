"""Relational helpers: tokens and counts, ranking, distinct rows, routing, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

# Default token rule: maximal runs of ASCII letters and digits; everything else separates.
WORD_PATTERN = "[^A-Za-z0-9]+"


def tokenize(df: DataFrame, col: str, pattern: str = WORD_PATTERN, lower: bool = True, out: str = "word") -> DataFrame:
    """One row per token of ``col``; the separator ``pattern`` is a regex and empty tokens are dropped.

    Text is split before lower-casing, so a character that lower-cases into
    a token character (such as the Kelvin sign) still separates tokens.
    """
    tokens = df.select(F.explode(F.split(F.col(col), pattern)).alias(out)).where(F.col(out) != "")
    return tokens.select(F.lower(out).alias(out)) if lower else tokens


def word_count(df: DataFrame, col: str, pattern: str = WORD_PATTERN, lower: bool = True) -> DataFrame:
    """(word, count) over every token of ``col``; works on batch and streaming input."""
    return tokenize(df, col, pattern, lower).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_keys(counts: DataFrame, key: str, count: str = "count", min_count: int = 2) -> DataFrame:
    """Keys counted at least ``min_count`` times, most frequent first, then by key."""
    return counts.where(F.col(count) >= min_count).orderBy(F.col(count).desc(), F.col(key).asc())


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` and number them 1..n.

    ``row_number() <= n`` is planned as a WindowGroupLimit, which trims each
    group to ``n`` rows on the map side before the shuffle, so a group with
    millions of candidates moves only ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def distinct_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest under ``order`` (a tuple of ascending column names).

    Planned as one hash aggregate with a partial step, so a hot key reduces to
    one row per task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, "_best.*").select(*df.columns)


def sort_limit(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """Global order, first ``n`` rows (a TakeOrderedAndProject: per-task top n, then merge)."""
    return df.orderBy(*order).limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def route_rows(df: DataFrame, routes: dict[str, Column]) -> dict[str, DataFrame]:
    """Side outputs: one filtered DataFrame per named predicate (a row may go to several)."""
    return {name: df.where(pred) for name, pred in routes.items()}


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions before an expensive map or a write."""
    return df.repartition(n)


def observe_counts(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are gathered while ``df`` is consumed.

    Metrics are computed by the tasks of the action that consumes ``df`` (for
    example a write) and merged on the driver, so there is no second pass; task
    retries are not double counted.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs
