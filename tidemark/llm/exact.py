"""Exact deduplication by naming blocks.

Texts are cut into blocks of fixed size. Equal blocks get the same integer name
and different blocks different ones, because the blocks themselves are compared,
not hashes of them. Names of adjacent blocks are then paired and each distinct
pair is named in turn, until one name is left per document. Documents with as
many blocks and the same name are equal, without any chance of a collision.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep, pieces
from tidemark.llm.groups import choose_one, drop_others, text_mark
from tidemark.session import read_table

#: Bytes of a block.
BLOCK = 1 << 15
# A place is a number for one block of one row: task, row within the task, and block within the row.
ROW_BITS, BLOCK_BITS = 27, 16


def cut_into_blocks(docs: DataFrame, key: str, text: str, block: int) -> DataFrame:
    """Two kinds of rows: documents with the places of their blocks, and blocks with their place.

    A block that occurs again among the documents a task has at hand appears once
    and all of those documents refer to its first place, so that frequent blocks
    travel once per piece of input.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kind}, mark long, row long, text_sha256 string, places array<long>, place long, block binary")

    names = [key, "mark", "row", "text_sha256", "places", "place", "block"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << ROW_BITS
        for batch in pieces(batches, text, 16 << 20):
            first: dict[bytes, int] = {}
            rows, digests, places = range(row, row + batch.num_rows), [], []
            for value in batch[1]:
                content = (value.as_py() or "").encode().lower()  # of bytes: A to Z only
                digests.append(hashlib.sha256(content).hexdigest())
                places.append([first.setdefault(content[at:at + block], row << BLOCK_BITS | i)
                               for i, at in enumerate(range(0, max(1, len(content)), block))])
                row += 1
            n, m = batch.num_rows, len(first)
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch["mark"], pa.array(rows, pa.int64()), pa.array(digests, pa.string()), pa.array(places, pa.list_(pa.int64())),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary())], names)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(m, batch[0].type), pa.nulls(m, pa.int64()), pa.nulls(m, pa.int64()), pa.nulls(m, pa.string()), pa.nulls(m, pa.list_(pa.int64())),
                 pa.array(first.values(), pa.int64()), pa.array(first, pa.binary())],
                names)

    return docs.select(key, text, text_mark(text).alias("mark")).mapInArrow(scan, schema)


def name_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: ``key``, ``mark``, ``row`` (a number of its own), ``text_sha256``, ``blocks`` and ``name``.

    Two rows have the same ``blocks`` and ``name`` exactly if their texts are equal
    after lower-casing A to Z. A null text counts as empty.
    """
    cut = keep(cut_into_blocks(docs, key, text, block), "blocks")
    rows = cut.where("row is not null").withColumn("blocks", F.size("places")).drop("place", "block")
    # The smallest place of a block serves as its name.
    names = keep(cut.where("place is not null").groupBy("block")
                 .agg(F.min("place").alias("name"), F.collect_list("place").alias("place"))
                 .select("name", F.explode("place").alias("place")), "names")
    short = (rows.where("blocks = 1").withColumn("place", F.col("places")[0])
             .join(names, "place").select(key, "mark", "row", "text_sha256", "blocks", "name"))
    longest = rows.agg(F.max("blocks")).first()[0] or 1
    if longest == 1:
        return short
    level = keep(rows.where("blocks > 1").select("row", F.posexplode("places").alias("at", "place")).join(names, "place")
                 .select("row", "at", "name"), "names")
    while longest > 1:
        half = F.floor(F.col("at") / 2)
        side = lambda odd: F.max(F.when(F.col("at") % 2 == odd, F.col("name")))
        pairs = keep(level.groupBy("row", half.alias("at")).agg(side(0).alias("a"), F.coalesce(side(1), F.lit(-1)).alias("b")), "pairs")
        place = F.shiftleft("row", BLOCK_BITS).bitwiseOR(F.col("at"))
        level = keep(pairs.join(keep(pairs.groupBy("a", "b").agg(F.min(place).alias("name")), "names"), ["a", "b"])
                     .select("row", "at", "name"), "names")
        longest = (longest + 1) // 2
    return short.unionByName(rows.where("blocks > 1").join(level, "row").select(key, "mark", "row", "text_sha256", "blocks", "name"))


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """Per row of ``docs``: ``key``, ``mark``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest key stays; a null key counts as the
    smallest, and of repeated rows one stays. ``mark`` is a hash of the text as it
    is. Other columns are not read.
    """
    return choose_one(keep(name_documents(docs, key, text, block), "named"), ["blocks", "name"], key).select(
        key, "mark", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    return drop_others(docs, find_copies(docs, key, text), key, text)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return find_copies(read_table(spark, base_dir, "documents")).drop("mark")
