"""Groups of alike documents: which one stays, and how to drop the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import keep


def text_mark(text: str) -> Column:
    """Hash that tells rows with the same key but different texts apart. Null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def choose_one(rows: DataFrame, group: list[str], key: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows with a unique ``row``.

    The row with the largest key of each group stays, the later of repeated ones.
    A null in ``group`` makes a group of its own. ``rows`` is read twice.
    """
    # Only groups of two or more go through the join. Written first, they let Spark split a large group.
    groups = keep(rows.groupBy(*group).agg(F.count("*").alias("_n"), F.max(F.struct(key, "row")).alias("_best"))
                  .where("_n > 1").dropna(subset=group), "groups")
    best = lambda field: F.when(F.col("_n").isNull(), F.col(field)).otherwise(F.col("_best")[field])
    return rows.join(groups, group, "left").withColumns({
        "keep_id": best(key), "group_size": F.coalesce("_n", F.lit(1)).cast("long"), "kept": F.col("row") == best("row")}).drop("_n", "_best")


def drop_others(docs: DataFrame, found: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` without the rows that ``found`` (``key``, ``mark``, ``kept``) does not keep, all columns as they were."""
    rows = keep(found.select(F.col(key).alias("_key"), F.col("mark").alias("_mark"), "kept"), "found")
    own = docs[key], F.xxhash64(F.coalesce(docs[text], F.lit("")))
    same = lambda other: own[0].eqNullSafe(other["_key"]) & (own[1] == other["_mark"])
    dropped = rows.where("not kept").select("_key", "_mark")
    out = docs.join(dropped, same(dropped), "left_anti")
    # Where rows repeat key and text, the join took the one that stays along with the others: put one back.
    repeated = keep(rows.groupBy("_key", "_mark").agg(F.max("kept").alias("kept"), F.min("kept").alias("all"))
                    .where("kept and not all").drop("kept", "all"), "repeated")
    if repeated.isEmpty():
        return out
    mark = "_" * (1 + max(map(len, docs.columns)))  # no column of docs has this name
    again = docs.join(repeated, same(repeated), "left_semi").withColumn(mark, text_mark(text))
    return out.unionByName(again.dropDuplicates([key, mark]).drop(mark))
