"""Near-duplicate documents by consistent weighted sampling.

A document is a bag of shingles of five words, weighted by TF-IDF. Improved
consistent weighted sampling draws shingles so that two documents draw the same
one with a chance equal to their weighted Jaccard similarity. Documents that agree
in all draws of a band are candidates; the similarity itself is then computed from
their shingles. Groups are the connected components of the pairs that pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep, pieces, ranges, text_bytes
from tidemark.llm.frequency import PLACE, count_places
from tidemark.llm.groups import choose_one, drop_others, text_mark
from tidemark.llm.words import STEP, mix, words_of
from tidemark.session import read_table

SHINGLE, BANDS, DRAWS = 5, 12, 5
#: Documents and bytes of shingles in a block. Blocks of a bucket are compared two at a time.
BLOCK, BLOCK_BYTES = 256, 8 << 20
#: Bits of a shingle's hash. The rest of a 64-bit number holds its document or its count.
BITS = 44
HASH = np.uint64((1 << BITS) - 1)

# Lower-case letters, digits and bytes above ASCII make words; 0 separates them.
LETTERS = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in bytes(range(256)).lower()], np.uint64)
ODD = np.random.default_rng(3).integers(1 << 62, 1 << 63, 2 + SHINGLE + BANDS * DRAWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_keys(texts: pa.Array) -> np.ndarray:
    """Document and hash of every shingle in one number.

    A document of fewer words than a shingle has one shingle of them all.
    """
    document, word = words_of(*text_bytes(texts), LETTERS)
    n = len(word)
    own = np.concatenate([document, np.full(SHINGLE, -1)])
    word = np.concatenate([word, np.zeros(SHINGLE, np.uint64)])
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total += np.where(own[k:k + n] == document, word[k:k + n], np.uint64(0)) * ODD[k]
    valid = (own[SHINGLE - 1:SHINGLE - 1 + n] == document) | (np.diff(document, prepend=-1) != 0)
    return document[valid].astype(np.uint64) << np.uint64(BITS) | mix(total[valid]) >> np.uint64(64 - BITS)


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and count of every distinct shingle, by document and hash."""
    keys = np.sort(shingle_keys(texts))
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return (keys[at] >> np.uint64(BITS)).astype(np.int64), keys[at] & HASH, np.diff(at, append=len(keys))


class Rarity(NamedTuple):
    """Inverse document frequency of every shingle, as a share of the most that it can be."""
    levels: Broadcast  # of the places of shingles
    weights: np.ndarray  # of the levels

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self.weights[self.levels.value[shingles >> np.uint64(BITS - PLACE)]]


def weigh_shingles(docs: DataFrame, text: str) -> Rarity:
    """IDF of all shingles, from the number of documents that each occurs in.

    Of n documents, a shingle in d of them has the weight log(n ** 3 / d), divided by
    log(n ** 3). This smooth form leaves at least two thirds to what all documents
    have, so large groups of near copies do not lose the weight of what they share.
    """
    levels = count_places(docs, text, lambda texts: shingles_of(texts)[1] >> np.uint64(BITS - PLACE))
    most = 3 * np.log2(max(docs.count(), 2))
    weights = np.maximum(1 - np.arange(256) / 8 / most, 2 / 3).astype(np.float32)
    return Rarity(docs.sparkSession.sparkContext.broadcast(levels), weights)


# Random numbers of the sampling, picked by 16 bits of a shingle's hash.
_random = np.random.default_rng(17)
GAMMA, LOG_GAMMA, SHIFT = (_random.gamma(2, 1, 1 << 16).astype(np.float32), np.log(_random.gamma(2, 1, 1 << 16)).astype(np.float32),
                           _random.random(1 << 16, np.float32))


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """The upper half of 64-bit numbers that sort as the (not very negative) values do."""
    return np.maximum(values + np.float32(512), np.float32(1e-3)).astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


UNIT = ordered_bits(LOG_GAMMA + GAMMA * SHIFT - GAMMA)  # the order of shingles with weight 1


def sketch(document: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Keys of the bands, a row for each document that has shingles."""
    first = np.flatnonzero(np.diff(document, prepend=-1))
    low = shingle & np.uint64(0xFFFFFFFF)
    other = np.flatnonzero(weight != 1)
    log_weight = np.log(weight[other])
    keys = np.zeros((len(first), BANDS), np.uint64)
    for k in range(BANDS * DRAWS):
        drawn = ((shingle * ODD[2 + SHINGLE + k]) >> np.uint64(48)).astype(np.intp)
        order = np.take(UNIT, drawn, mode="clip") | low
        if len(other):
            own = drawn[other]
            step = np.floor(log_weight / GAMMA[own] + SHIFT[own])
            value = LOG_GAMMA[own] - GAMMA[own] * (step - SHIFT[own]) - GAMMA[own]
            order[other] = ordered_bits(value) | ((low[other] + step.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & np.uint64(0xFFFFFFFF))
        keys[:, k // DRAWS] = mix(keys[:, k // DRAWS] + (np.minimum.reduceat(order, first) & np.uint64(0xFFFFFFFF)) + np.uint64(k))
    return keys


def sketch_documents(docs: DataFrame, rarity: Rarity, key: str, text: str) -> DataFrame:
    """Per row: ``key``, ``mark``, ``row``, ``same`` (equal for equal bags of shingles) and the keys of its ``bands``."""
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in pieces(batches, text, STEP):
            n = batch.num_rows
            document, shingle, count = shingles_of(batch[1])
            same, bands = [None] * n, [None] * n
            if len(document):
                keys = sketch(document, shingle, count * rarity.of(shingle))
                first = np.flatnonzero(np.diff(document, prepend=-1))
                prints = np.stack([np.add.reduceat(mix(shingle * ODD[i] + count.astype(np.uint64)), first) for i in (0, 1)], axis=1)
                for i, d in enumerate(document[first]):
                    same[d], bands[d] = prints[i].tobytes(), keys[i].view(np.int64)
            yield pa.RecordBatch.from_arrays([batch[0], batch[2], pa.array(np.arange(row, row + n)), pa.array(same, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], [key, "mark", "row", "same", "bands"])
            row += n

    return docs.select(key, text, text_mark(text).alias("mark")).mapInArrow(
        scan, f"`{key}` {kind}, mark long, row long, same binary, bands array<long>")


def share_buckets(nodes: DataFrame) -> DataFrame:
    """Members (``place``, ``bucket``, ``same``) of all buckets of two or more, with the ``first`` and ``last`` of each.

    Even places are buckets of one band. Odd ones are of two bands together: they
    bring documents that are more alike to a first and last of their own.
    """
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.array(
        F.xxhash64(i, F.get("bands", i)), F.xxhash64(i, F.get("bands", i), F.get("bands", (i + 1) % BANDS)))))
    members = nodes.select("same", F.posexplode(pairs).alias("place", "bucket"))
    ends = keep(members.groupBy("bucket").agg(F.min("same").alias("first"), F.max("same").alias("last")).where("first < last"), "buckets")
    return keep(members.join(ends, "bucket").select("place", "bucket", "same", "first", "last"), "members")


def in_order(one: str, two: str) -> list[Column]:
    return [F.least(one, two).alias("a"), F.greatest(one, two).alias("b")]


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each document with the first and the last of its buckets."""
    return keep(members.select("same", F.explode(F.array("first", "last")).alias("end")).where("same != end")
                .select(*in_order("same", "end")).distinct(), "pairs")


def similar_pairs(pairs: DataFrame, profiles: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """Pairs whose weighted Jaccard similarity reaches ``threshold``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for a, b in zip(batch["one"], batch["two"]):
                (one, one_weight), (two, two_weight) = (
                    (bag >> np.uint64(20), (bag & np.uint64((1 << 20) - 1)) * rarity.of(bag >> np.uint64(20)))
                    for bag in (np.frombuffer(side.as_py(), np.uint64) for side in (a, b)))
                at = np.minimum(np.searchsorted(two, one), len(two) - 1)
                both = np.minimum(one_weight, two_weight[at])[two[at] == one].sum()
                passed.append(bool(both >= threshold * (one_weight.sum() + two_weight.sum() - both)))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    side = lambda end, name: profiles.select(F.col("same").alias(end), F.col("profile").alias(name))
    return pairs.join(side("a", "one"), "a").join(side("b", "two"), "b").select("a", "b", "one", "two").mapInArrow(check, "a binary, b binary")


def bag_profiles(docs: DataFrame, wanted: DataFrame, text: str) -> DataFrame:
    """``same`` and ``profile``, the shingles with their counts, for the rows of ``docs`` that ``wanted`` names."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, STEP):
            document, shingle, count = shingles_of(batch[1])
            bags = shingle << np.uint64(20) | np.minimum(count, (1 << 20) - 1).astype(np.uint64)
            bounds = np.searchsorted(document, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array([bags[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())],
                                             ["same", "profile"])

    # Candidates are a share of all documents, so the join shuffles at every size.
    return docs.join(wanted.hint("merge"), wanted["_mark"] == text_mark(text)).select("same", text).mapInArrow(scan, "same binary, profile binary")


def components(edges: DataFrame) -> DataFrame:
    """``same`` and ``root``, the smallest node that it is connected to, for every node of ``edges`` (``a``, ``b``).

    Nodes take the smallest label around them, then the label of that label, so
    that long chains close in a few steps.
    """
    both = keep(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = keep(both.groupBy(F.col("a").alias("same")).agg(F.min("b").alias("near")).select("same", F.least("same", "near").alias("root")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("same", "b"), "b").groupBy(F.col("a").alias("same")).agg(F.min("root").alias("near"))
        nearer = keep(labels.join(around, "same").select("same", F.col("root").alias("old"), F.least("root", "near").alias("root")), "labels")
        if nearer.where("root != old").isEmpty():
            return labels
        jump = nearer.select(F.col("same").alias("root"), F.col("root").alias("next"))
        labels = keep(nearer.join(jump, "root").select("same", F.col("next").alias("root")), "labels")


def open_buckets(rest: DataFrame, roots: DataFrame) -> DataFrame:
    """``rest`` (``bucket``, ``same``) with each document's ``root``, where a bucket holds more than one group.

    ``n`` is the number of documents in the bucket, ``apart`` that of its pairs from different groups.
    """
    rooted = keep(rest.join(roots, "same", "left").select("bucket", "same", F.coalesce("root", "same").alias("root")), "rooted")
    sizes = keep(rooted.groupBy("bucket", "root").agg(F.count("*").alias("own")).groupBy("bucket")
                 .agg(F.sum("own").alias("n"), F.sum(F.col("own") * F.col("own")).alias("_inner"))
                 .select("bucket", "n", ((F.col("n") * F.col("n") - F.col("_inner")) / 2).alias("apart")).where("apart > 0"), "sizes")
    return keep(rooted.join(sizes, "bucket"), "open")


def pivot_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of each document with one pivot of its bucket, and the pivots (``bucket``, ``pivot``).

    The pivot is the document that meets most others in all its buckets. Where many
    copies were made from one original, that is the original.
    """
    met = keep(members.groupBy("same").agg(F.sum("n").alias("met")), "met")
    pivots = keep(members.select("bucket", "same", "root").join(met, "same").groupBy("bucket")
                  .agg(F.max(F.struct("met", "same", "root")).alias("_best"))
                  .select("bucket", F.col("_best.same").alias("pivot"), F.col("_best.root").alias("_root")), "pivots")
    pairs = members.join(pivots, "bucket").where("root != _root").select(*in_order("same", "pivot")).distinct()
    return keep(pairs, "pairs"), pivots.drop("_root")


def link_blocks(rarity: Rarity, threshold: float, rows: pa.Table) -> pa.Table:
    """Roots (``a``, ``b``) of groups in two blocks that similar documents join.

    ``rows`` holds ``root`` and ``profile`` of the documents, and whether they
    are in the ``left`` and in the ``right`` block; the two can be the same.
    """
    names = rows["root"].to_pylist()
    group = np.unique(np.array(names, object), return_inverse=True)[1]
    bags = [np.frombuffer(bag.as_py(), np.uint64) for bag in rows["profile"]]
    left, right = (np.flatnonzero(rows[side].to_numpy()) for side in ("left", "right"))
    links: list[tuple[bytes, bytes]] = []
    if len(left) and len(right):
        size = np.array([len(bags[i]) for i in right])
        packed = np.concatenate([bags[i] for i in right])
        order = np.argsort(packed >> np.uint64(20), kind="stable")
        shingle, owner = packed[order] >> np.uint64(20), np.repeat(np.arange(len(right)), size)[order]
        weight = (packed[order] & np.uint64((1 << 20) - 1)) * rarity.of(shingle)
        total = np.bincount(owner, weight, len(right))
        for i in left:
            if (group[right] == group[i]).all():
                continue
            own = bags[i] >> np.uint64(20)
            own_weight = (bags[i] & np.uint64((1 << 20) - 1)) * rarity.of(own)
            low = np.searchsorted(shingle, own)
            count = np.searchsorted(shingle, own, "right") - low
            at = ranges(low, count)
            both = np.bincount(owner[at], np.minimum(weight[at], np.repeat(own_weight, count)), len(right))
            for j in right[both >= threshold * (own_weight.sum() + total - both)]:
                if group[j] != group[i]:
                    links.append((min(names[i], names[j]), max(names[i], names[j])))
                    group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def compare_all(members: DataFrame, profiles: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """Roots of groups that similar documents join, from all pairs of each bucket. Each two blocks of a bucket are a piece of work of their own."""
    sized = keep(members.join(profiles.select("same", F.length("profile").alias("_size")), "same"), "sized")
    blocks = keep(sized.groupBy("bucket").agg(F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("_size") / BLOCK_BYTES)).alias("_blocks")), "blocks")
    own = F.pmod(F.xxhash64("same"), F.col("_blocks"))
    placed = sized.join(blocks, "bucket").withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    work = placed.select("bucket", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), "_own", "same", "root")
    rows = work.join(profiles.select("same", "profile"), "same").select(
        "bucket", "low", "high", "root", "profile", (F.col("_own") == F.col("low")).alias("left"), (F.col("_own") == F.col("high")).alias("right"))

    def link(rows: pa.Table) -> pa.Table:
        return link_blocks(rarity, threshold, rows)

    return rows.groupBy("bucket", "low", "high").applyInArrow(link, "a binary, b binary")


def roots_of(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``pairs`` of documents as pairs of their roots."""
    for end in ("a", "b"):
        own = roots.select(F.col("same").alias(end), F.col("root").alias("_root"))
        pairs = pairs.join(own, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    return pairs.select("a", "b")


def join_groups(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` (``a``, ``b``) between roots joined their groups. A document without a group is its own root."""
    joined = keep(components(links), "joined")
    moved = roots.join(joined.select(F.col("same").alias("root"), F.col("root").alias("_next")), "root", "left")
    single = joined.join(roots, "same", "left_anti")
    return keep(moved.select("same", F.coalesce("_next", "root").alias("root")).unionByName(single), "roots")


def link_rest(members: DataFrame, links: DataFrame, profiles: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """``roots`` of all documents once every pair of a bucket is compared or in one group.

    The first and the last of each bucket have met all others. While there are many
    pairs left and pivots join at least half of them, the rest meets a pivot at a
    time; then all that is left is compared.
    """
    rest = members.where("place % 2 = 0 and same != first and same != last").select("bucket", "same")
    roots, before = keep(components(links), "roots"), None
    while True:
        unlinked = open_buckets(rest, roots)
        rows, apart = unlinked.agg(F.count("*"), F.sum(F.col("apart") / F.col("n"))).first()
        if not rows:
            return roots
        few = apart <= BLOCK * rows or (before is not None and apart > before / 2)
        if few:
            found = compare_all(unlinked, profiles, rarity, threshold)
        else:
            pairs, pivots = pivot_pairs(unlinked)
            found = roots_of(similar_pairs(pairs, profiles, rarity, threshold), roots)
            rest = keep(unlinked.join(pivots, "bucket").where("same != pivot").select("bucket", "same"), "rest")
        found = keep(found.distinct(), "similar")
        if not found.isEmpty():
            roots = join_groups(roots, found)
        if few:
            return roots
        before = apart


def find_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Per row of ``docs``: ``key``, ``mark``, ``keep_id``, ``group_size`` and ``kept``.

    Words are compared without case and punctuation. Of each group the row with
    the largest key stays; a null key counts as the smallest, and of repeated rows
    one stays. A text without words, such as a null or empty one, is alone. Other
    columns are not read.
    """
    rarity = weigh_shingles(docs, text)
    rows = keep(sketch_documents(docs, rarity, key, text), "sketches")
    nodes = keep(rows.where("same is not null").groupBy("same").agg(F.first("bands").alias("bands"), F.min("mark").alias("_mark")), "nodes")
    members = share_buckets(nodes)
    pairs = candidate_pairs(members)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("same")).distinct()
    # Rows with the same text have the same mark, so one row per mark is enough.
    texts = docs.select(text).where(F.length(text) > 0)
    profiles = keep(bag_profiles(texts, keep(nodes.join(ends, "same").select("same", "_mark"), "wanted"), text).dropDuplicates(["same"]), "profiles")
    roots = link_rest(members, keep(similar_pairs(pairs, profiles, rarity, threshold), "similar"), profiles, rarity, threshold)
    grouped = rows.drop("bands").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    return choose_one(keep(grouped, "grouped"), ["root"], key).select(key, "mark", "keep_id", "group_size", "kept")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns as they were."""
    return drop_others(docs, find_near_copies(docs, key, text), key, text)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of near copies."""
    return find_near_copies(read_table(spark, base_dir, "documents")).drop("mark")
