"""Documents whose sets of word n-grams are alike, by an exact Jaccard join.

Shingles have one order everywhere, from rare to common. Two sets that are alike share
one of the first shingles of each, so only those go into the index: a list of sets for
each shingle. What sets have in common saves most of the work:

* Lists with the same members count once, and a list whose members are in one group
  already is closed.
* Long lists are cut into blocks by size and by the shingle's position in the set. Two
  blocks are skipped if no sets of such sizes can be alike when they share a shingle at
  such positions.
* Within blocks, sets follow each other by likeness. The overlaps of one with all others
  come from those of the set before it, changed by the shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep, pieces, ranges, text_bytes
from tidemark.llm.frequency import PLACE, count_places
from tidemark.llm.neardup import join_groups, pivot_pairs, roots_of
from tidemark.llm.words import STEP, mix, words_of
from tidemark.session import read_table

#: Sets in a block of a list.
BLOCK = 512
#: Bits of a hash's place in the table that tells which rows are wanted. A word of the table holds 2 ** 6 places.
FILTER = 27

# White space separates words; letters A-Z count as a-z. No other byte is 0.
VALUES = np.array([0 if b in b" \t\n\v\f\r" else b + 1 for b in bytes(range(256)).lower()], np.uint64)
ODD = np.random.default_rng(12).integers(1 << 62, 1 << 63, 32, np.uint64) * np.uint64(2) + np.uint64(1)


def sets_of(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle, by document and hash. Fewer words than a shingle has make one of them all."""
    document, word = words_of(*text_bytes(texts), VALUES)
    n = len(word)
    own = np.append(document, np.full(words, -1))
    word = np.append(word, np.zeros(words, np.uint64))
    total = np.zeros(n, np.uint64)
    for k in range(words):
        total += np.where(own[k:k + n] == document, word[k:k + n] | np.uint64(1), np.uint64(0)) * ODD[k]
    valid = (own[words - 1:words - 1 + n] == document) | (np.diff(document, prepend=-1) != 0)
    document, shingle = document[valid], mix(total[valid])
    order = np.lexsort((shingle, document))
    document, shingle = document[order], shingle[order]
    new = (np.diff(document, prepend=-1) != 0) | np.append(True, shingle[1:] != shingle[:-1])[:len(shingle)]
    return document[new], shingle[new]


def places_of(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - PLACE)


def prefix_length(size: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """How many first shingles of a set meet one at least of every alike set. Such a set holds ``percent`` of them or more."""
    spare = size * (100 - percent) / 100
    return (F.floor(spare) if isinstance(size, Column) else np.floor(spare).astype(np.int64)) + 1


def index_sets(docs: DataFrame, levels: np.ndarray, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row: ``key``, two marks of the row, ``size`` of its set, ``print`` (equal for equal sets, null for empty ones), and its first shingles as ``prefix``.

    Shingles are in order of ``levels``, which grow with the number of documents that have them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, STEP):
            document, shingle = sets_of(batch[1], words)
            first = np.flatnonzero(np.diff(document, prepend=-1))
            size = np.bincount(document, minlength=batch.num_rows)
            prints = np.full(batch.num_rows, None)
            if len(first):
                sums = np.stack([np.add.reduceat(mix(shingle * ODD[i]), first) for i in (-1, -2)], axis=1)
                prints[document[first]] = [row.tobytes() for row in sums]
            length = np.where(size > 0, prefix_length(size, percent), 0)
            ordered = shingle[np.lexsort((shingle, shared.value[places_of(shingle)], document))]
            prefix = pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), ordered[ranges(np.cumsum(size) - size, length)].view(np.int64))
            yield pa.RecordBatch.from_arrays([batch[0], batch[2], batch[3], pa.array(size), pa.array(prints, pa.binary()), prefix], names)

    names = [key, "_one", "_two", "size", "print", "prefix"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text, *row_marks(key, text)).mapInArrow(scan, f"`{key}` {kind}, _one long, _two long, size long, print binary, prefix array<long>")


def row_marks(key: str, text: str) -> list[Column]:
    """Two hashes that together tell a row from others."""
    return [F.xxhash64(key, text).alias("_one"), F.xxhash64(text, key, F.lit(1)).alias("_two")]


def mark_places(rows: DataFrame, mark: str) -> Broadcast:
    """A table with one bit for each place of a hash, set for those in the column ``mark``. Its size is the same for every corpus."""
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({mark}, {64 - FILTER}) & 63 as int))")
    found = rows.groupBy(F.shiftrightunsigned(mark, 70 - FILTER).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << FILTER - 6, np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return rows.sparkSession.sparkContext.broadcast(table)


def keep_marked(rows: DataFrame, mark: str, table: Broadcast) -> DataFrame:
    """``rows`` without most of those whose ``mark`` is not in the ``table``. A join with them then shuffles little."""
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch[mark].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER)
            bits = table.value[place >> np.uint64(6)] >> (place & np.uint64(63))
            yield batch.filter(pa.array((bits & np.uint64(1)).astype(bool)))

    return rows.mapInArrow(sift, rows.schema)


def index_lists(sets: DataFrame) -> DataFrame:
    """Members of every list of two or more: ``bucket``, ``same``, ``size`` and the ``place`` of the shingle in the set.

    Lists with the same members come once; ``weight`` tells how many they were.
    """
    entries = sets.select("same", "size", F.posexplode("prefix").alias("place", "bucket"))
    lists = keep(entries.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("place").alias("_places"), F.bit_xor(F.xxhash64("same")).alias("_one"),
                                               F.bit_xor(F.xxhash64("same", F.lit(1))).alias("_two")).where("n > 1"), "lists")
    single = keep(lists.groupBy("n", "_one", "_two").agg(F.min_by("bucket", F.struct("_places", "bucket")).alias("bucket"), F.count("*").alias("weight"))
                  .select("bucket", "weight"), "lists")
    return keep(keep_marked(entries, "bucket", mark_places(single, "bucket")).join(single, "bucket"), "members")


def texts_of(wanted: DataFrame, docs: DataFrame, sets: DataFrame, key: str, text: str) -> DataFrame:
    """``same`` and one ``text`` for each of the sets that ``wanted`` names as ``same``.

    Most other rows of ``docs`` are left out before the join, so it shuffles few texts.
    """
    rows = keep(sets.join(wanted.select("same").distinct(), "same", "left_semi").select("same", "_row.*"), "wanted")
    likely = keep_marked(docs.select(F.col(text).alias("text"), *row_marks(key, text)), "_one", mark_places(rows, "_one"))
    # The rows are a share of all documents, so the join shuffles at every size.
    found = likely.join(rows.hint("merge"), ["_one", "_two"])
    return keep(found.groupBy("_one", "_two", "same").agg(F.first("text").alias("text")).select("same", "text"), "texts")


def alike(both: np.ndarray | Column, one: np.ndarray | Column, two: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Whether sets of sizes ``one`` and ``two`` with ``both`` shared shingles reach ``percent`` in Jaccard similarity."""
    return 100 * both >= percent * (one + two - both)


def most_shared(both: np.ndarray | Column, one: np.ndarray | Column, two: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """The most shingles that two sets of sizes ``one`` and ``two`` can share if they share ``both`` of their first ones.

    The prefix that ends first in the order of all shingles holds ``both`` shared ones.
    What else is shared lies behind it.
    """
    least, greatest = (F.least, F.greatest) if isinstance(both, Column) else (np.minimum, np.maximum)
    return both + greatest(least(one - prefix_length(one, percent), two - both), least(two - prefix_length(two, percent), one - both))


def alike_pairs(pairs: DataFrame, lists: DataFrame, find_texts: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are alike. Only pairs that share enough ``lists`` have their texts compared."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "one", STEP):
            (owner, one), (other, two) = (sets_of(batch[side], words) for side in ("one", "two"))
            sizes = [np.bincount(document, minlength=batch.num_rows) for document in (owner, other)]
            start, end = np.cumsum(sizes, axis=1) - sizes, np.cumsum(sizes, axis=1)
            both = np.array([len(own) - len(missing(own, two[start[1, i]:end[1, i]]))
                             for i in range(batch.num_rows) for own in [one[start[0, i]:end[0, i]]]], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(alike(both, *sizes, percent), pa.bool_()))

    ends = [lists.select(F.col("same").alias(end), F.col("size").alias(f"size_{end}"), F.col("lists").alias(f"lists_{end}")) for end in ("a", "b")]
    both = F.aggregate(F.array_intersect("lists_a", "lists_b"), F.lit(0).cast("long"), lambda total, entry: total + entry["weight"])
    most = most_shared(F.col("both"), F.col("size_a"), F.col("size_b"), percent)
    likely = keep(pairs.join(ends[0], "a").join(ends[1], "b").withColumn("both", both).where(alike(most, F.col("size_a"), F.col("size_b"), percent))
                  .select("a", "b"), "likely")
    texts = find_texts(likely.select(F.explode(F.array("a", "b")).alias("same")))
    side = lambda end, name: texts.select(F.col("same").alias(end), F.col("text").alias(name))
    return likely.join(side("a", "one"), "a").join(side("b", "two"), "b").select("a", "b", "one", "two").mapInArrow(check, "a long, b long")


def open_lists(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with their ``root``, of lists that hold more than one group.

    ``n`` is the length of the list, ``apart`` its number of pairs from different groups.
    """
    rooted = keep(members.join(roots, "same", "left").withColumn("root", F.coalesce("root", "same")), "rooted")
    sizes = keep(rooted.groupBy("bucket", "root").agg(F.count("*").alias("own")).groupBy("bucket")
                 .agg(F.sum("own").alias("n"), F.sum(F.col("own") * F.col("own")).alias("_inner"))
                 .select("bucket", "n", ((F.col("n") * F.col("n") - F.col("_inner")) / 2).alias("apart")).where("apart > 0"), "sizes")
    return keep(rooted.join(sizes, "bucket"), "open")


def block_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member once for every two blocks (``low``, ``high``) of its list in which sets can be alike.

    If sets of sizes a and b share a shingle at places i and j, they share no more than
    min(i, j) before it and min(a - i, b - j) from there on.
    """
    share = percent / 100
    level = F.floor(F.log("size") / -np.log(share))  # sets that are alike are one level apart at most
    cell = members.withColumn("_cell", F.when(F.col("n") <= BLOCK, 0).otherwise(level * 8 + F.floor(F.col("place") * 40 / F.col("size"))))
    counts = keep(cell.groupBy("bucket", "_cell").agg(F.ceil(F.count("*") / BLOCK).alias("_parts")), "cells")
    placed = keep(cell.join(counts, ["bucket", "_cell"]).withColumn("block", F.struct("_cell", F.pmod(F.xxhash64("same"), F.col("_parts")).alias("part")))
                  .select("bucket", "block", "same", "root", "size", "place"), "blocks")
    blocks = keep(placed.groupBy("bucket", "block").agg(
        F.min("size").alias("size"), F.max("place").alias("before"), F.max(F.col("size") - F.col("place")).alias("after"),
        F.min("root").alias("least"), F.max("root").alias("most")), "ranges")
    one, two = (blocks.select("bucket", *(F.col(c).alias(f"{c}_{end}") for c in blocks.columns[1:])) for end in ("a", "b"))
    most = F.least("before_a", "before_b") + F.least("after_a", "after_b")
    can = (F.col("block_a") <= F.col("block_b")) & (most * (1 + share) >= (F.col("size_a") + F.col("size_b")) * share * (1 - 1e-9))
    apart = F.least("least_a", "least_b") < F.greatest("most_a", "most_b")
    work = one.join(two, "bucket").where(can & apart).select("bucket", F.col("block_a").alias("low"), F.col("block_b").alias("high"))
    ends = work.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    return placed.join(ends, ["bucket", "block"]).select("bucket", "low", "high", "same", "root", (F.col("block") == F.col("low")).alias("left"),
                                                         (F.col("block") == F.col("high")).alias("right"))


def missing(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Entries of the sorted ``one`` that the sorted ``two`` lacks."""
    return one[two[np.minimum(np.searchsorted(two, one), len(two) - 1)] != one] if len(two) else one


class Holders:
    """Which of several sets hold an entry, and with what weight."""

    def __init__(self, sets: list[np.ndarray], weights: list[np.ndarray] | None = None):
        entry = np.concatenate(sets)
        order = np.argsort(entry, kind="stable")
        self.entry, self.owner = entry[order], np.repeat(np.arange(len(sets)), [len(own) for own in sets])[order]
        self.weight, self.n = None if weights is None else np.concatenate(weights)[order], len(sets)

    def count(self, entries: np.ndarray) -> np.ndarray:
        """The weight of the ``entries`` that each set holds."""
        low = np.searchsorted(self.entry, entries)
        at = ranges(low, np.searchsorted(self.entry, entries, "right") - low)
        return np.bincount(self.owner[at], None if self.weight is None else self.weight[at], self.n).astype(np.int64)


def sides(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.flatnonzero(rows[side].to_numpy()) for side in ("left", "right"))


def likely_members(rows: pa.Table, percent: int) -> pa.Table:
    """The ``rows`` of two blocks that share enough ``lists`` with a row of another group on the other side.

    Two sets often meet in many lists. They count in the first of these only.
    """
    left, right = sides(rows)
    size, root, bucket = rows["size"].to_numpy(), rows["root"].to_numpy(), rows["bucket"][0].as_py()
    column = rows["lists"].combine_chunks()
    entries, bounds = column.flatten(), np.append(0, np.cumsum(column.value_lengths().to_numpy()))
    lists, weights = ([values[i:j] for i, j in zip(bounds[:-1], bounds[1:])] for field in ("bucket", "weight") for values in [entries.field(field).to_numpy()])
    index, likely = Holders([lists[i] for i in right], [weights[i] for i in right]), np.zeros(len(size), bool)
    for i in left:
        most = most_shared(index.count(lists[i]), size[i], size[right], percent)
        near = alike(most, size[i], size[right], percent) & (root[right] != root[i])
        found = right[near & (index.count(lists[i][lists[i] < bucket]) == 0)] if near.any() else right[:0]
        likely[found] = True
        likely[i] |= len(found) > 0
    return rows.drop_columns(["size", "lists"]).filter(pa.array(likely))


def link_blocks(rows: pa.Table, words: int, percent: int) -> pa.Table:
    """Roots (``a``, ``b``) of groups that alike sets join, each of one ``left`` and one ``right`` text of ``rows``."""
    root, (left, right) = rows["root"].to_numpy(), sides(rows)
    document, shingle = sets_of(rows["text"].combine_chunks(), words)
    bounds = np.searchsorted(document, np.arange(len(root) + 1))
    bags = [shingle[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
    links: list[tuple[int, int]] = []
    if len(left) and len(right):
        size, group, index = np.diff(bounds)[right], root.copy(), Holders([bags[i] for i in right])
        before, both = np.zeros(0, np.uint64), np.zeros(len(right), np.int64)
        # Sets with a like beginning tend to be alike as a whole.
        for i in sorted(left, key=lambda i: bags[i][:2].tolist()):
            if (group[right] == group[i]).all():
                continue
            own = bags[i]
            new, gone = missing(own, before), missing(before, own)
            both = both + index.count(new) - index.count(gone) if len(new) + len(gone) < len(own) else index.count(own)
            before = own
            for j in right[alike(both, len(own), size, percent)]:
                if group[j] != group[i]:
                    links.append((min(root[i], root[j]), max(root[i], root[j])))
                    group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def compare_lists(rest: DataFrame, lists: DataFrame, find_texts: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """Roots (``a``, ``b``) of groups that alike sets join, from all pairs of each list."""
    def sift(rows: pa.Table) -> pa.Table:
        return likely_members(rows, percent)

    def link(rows: pa.Table) -> pa.Table:
        return link_blocks(rows, words, percent)

    blocks = block_pairs(rest, percent)
    likely = keep(blocks.join(lists, "same").select(*blocks.columns, "size", "lists").groupBy("bucket", "low", "high").applyInArrow(sift, blocks.schema), "likely")
    return (likely.join(find_texts(likely), "same").select("bucket", "low", "high", "root", "text", "left", "right")
            .groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long"))


def link_sets(members: DataFrame, find_texts: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """``same`` and ``root`` of every set that is alike to another; groups are connected by links and share a root.

    While lists are long and it joins many, each list meets one of its sets at a time:
    the one that meets most others. The rest is compared block by block. Each time
    ``find_texts`` gives the texts of those sets only that share enough lists.
    """
    lists = keep(members.groupBy("same").agg(F.first("size").alias("size"), F.collect_list(F.struct("bucket", "weight")).alias("lists")), "lists")
    roots, before = members.sparkSession.createDataFrame([], "same long, root long"), None
    while True:
        rest = open_lists(members, roots)
        rows, apart = rest.agg(F.count("*"), F.sum(F.col("apart") / F.col("n"))).first()
        if not rows:
            return roots
        last = apart <= rows or (before is not None and apart > before / 2)
        if last:
            found = compare_lists(rest, lists, find_texts, words, percent)
        else:
            pairs, pivots = pivot_pairs(rest)
            found = roots_of(alike_pairs(pairs, lists, find_texts, words, percent), roots)
            members = keep(rest.join(pivots, "bucket").where("same != pivot").select("bucket", "same", "size", "place"), "members")
        found = keep(found.distinct(), "links")
        if not found.isEmpty():
            roots = join_groups(roots, found)
        if last:
            return roots
        before = apart


def find_links(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key it is linked to, directly or through others.

    A document's set holds its distinct shingles of ``words`` words; a shorter text has
    one of all its words. Words end at ASCII white space, A-Z count as a-z. Two documents
    link when the intersection of their sets is at least ``percent`` of the union. A text
    without words, such as a null or empty one, has 0 shingles and is linked to nothing.
    Repeated rows link with each other. A null key is no component's smallest unless all
    its keys are null. An empty table gives an empty result. Other columns are not read.
    """
    levels = count_places(docs, text, lambda texts: places_of(sets_of(texts, words)[1]))
    rows = keep(index_sets(docs, levels, key, text, words, percent), "sets")
    sets = keep(rows.where("print is not null").groupBy("print").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"), F.min(F.struct("_one", "_two")).alias("_row"))
                .withColumn("same", F.monotonically_increasing_id()), "sets")
    roots = link_sets(index_lists(sets), lambda wanted: texts_of(wanted, docs, sets, key, text), words, percent)
    groups = sets.select("print", "same").join(roots, "same", "left").select("print", F.coalesce("root", "same").alias("root"))
    grouped = keep(rows.select(key, "size", "print").join(groups, "print", "left").select(key, "size", "root"), "grouped")
    least = grouped.where("root is not null").groupBy("root").agg(F.min(key).alias("_least"), F.count("*").alias("_n")).where("_n > 1")
    return grouped.join(least.drop("_n"), "root", "left").select(key, F.col("size").alias("n_shingles"), F.coalesce("_least", key).alias("component_id"))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its component of documents that share 85% of their 4-word shingles."""
    return find_links(read_table(spark, base_dir, "documents"))
