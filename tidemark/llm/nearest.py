"""Exact search for the largest inner products with metric trees.

The vectors of a partition form an M-tree of two levels: pages of vectors around
routing vectors, each page with its covering radius, each vector with its distance
to the routing vector. A query first visits the page that can hold the best score,
then those that can still improve its results; a page is compared with all its
visitors in one matrix product, without the vectors that stored distances rule out.
Partial results of the trees are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import keep
from tidemark.session import read_table

#: Vectors of a tree and of a page, and queries that travel together. Vectors are sent once per block of
#: queries and queries once per tree, so trees and blocks of about the same size send the least.
TREE, PAGE, QUERIES = 10_000, 128, 8192
#: Queries that visit the pages of a tree together.
TOGETHER = 1024


class Tree(NamedTuple):
    ids: np.ndarray  # of the vectors, page by page, farthest from the routing vector last
    vectors: np.ndarray
    distances: np.ndarray  # of each vector to the routing vector of its page
    bounds: np.ndarray  # where each page begins; one more at the end
    routes: np.ndarray  # routing vectors
    radii: np.ndarray  # covering radius of each page


def build_tree(ids: np.ndarray, vectors: np.ndarray, page: int = PAGE, whole: bool = False) -> Tree:
    """Split the vectors by nearness to two far apart ones until each part fits a page.

    With ``whole`` they are kept as integers, for products that a double cannot hold.
    """
    parts, pages = [np.lexsort((ids,))], []
    while parts:
        part = parts.pop()
        own = vectors[part]
        center = own.mean(axis=0)
        away = ((own - center) ** 2).sum(axis=1)
        if len(part) <= page:
            order = np.argsort(away, kind="stable")
            pages.append((part[order], center, np.sqrt(away[order])))
            continue
        a = own[away.argmax()]
        b = own[((own - a) ** 2).sum(axis=1).argmax()]
        order = np.argsort(own @ (a - b), kind="stable")  # halves, so that equal vectors split too
        parts += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
    rows = np.concatenate([p[0] for p in pages])
    return Tree(ids[rows], vectors[rows].astype(np.int64) if whole else vectors[rows], np.concatenate([p[2] for p in pages]), np.cumsum([0] + [len(p[0]) for p in pages]),
                np.stack([p[1] for p in pages]), np.array([p[2][-1] for p in pages]))


def search(tree: Tree, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, id and score of the ``k`` best vectors for each query other than its own, best first, ties to smaller ids."""
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    slack = 1e-9 * (1 + lengths * (np.abs(tree.routes).max() + tree.radii.max()) * tree.routes.shape[1])
    at_route = queries @ tree.routes.T
    # A vector at distance d from its routing vector differs from it by |query| * d at most.
    reach = at_route + np.outer(lengths, tree.radii) + slack[:, None]
    favourite = reach.argmax(axis=1)
    own = queries.astype(tree.vectors.dtype)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, own.dtype)
    worst, full = np.zeros(len(queries), own.dtype), np.zeros(len(queries), bool)
    found, waiting = [best], 0
    # Each query first meets the page that promises most, so that most pages can be ruled out for it later.
    for first in (True, False):
        for page in range(len(tree.routes)):
            asked = np.flatnonzero((favourite == page) == first)
            asked = asked[~full[asked] | (reach[asked, page] >= worst[asked])]
            if len(asked):
                low, high = tree.bounds[page], tree.bounds[page + 1]
                # Vectors lie in order of distance: those too near the routing vector to reach any worst result come first.
                if full[asked].all() and lengths[asked].all():
                    low += np.searchsorted(tree.distances[low:high], ((worst - at_route[:, page] - slack)[asked] / lengths[asked]).min())
                scores = own[asked] @ tree.vectors[low:high].T
                at, vector = np.nonzero((scores >= worst[asked, None]) | ~full[asked, None])
                other = tree.ids[low + vector] != query_ids[asked[at]]
                at, vector = at[other], vector[other]
                found.append((asked[at], tree.ids[low + vector], scores[at, vector]))
                waiting += len(at)
            if waiting > 4 * k * len(queries) or page == len(tree.routes) - 1:
                places, ids, scores = map(np.concatenate, zip(*found))
                order = np.lexsort((ids, -scores, places))
                rank = np.arange(len(order)) - np.searchsorted(places[order], places[order])
                order, last = order[rank < k], order[rank == k - 1]
                worst[places[last]], full[places[last]] = scores[last], True
                best = places[order], ids[order], scores[order]
                found, waiting = [best], 0
    return best


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``key`` (long, not null) and ``vector`` (array of whole numbers as
    double). Returns ``query_id``, ``rank`` from 1, ``key`` and ``score``; a row is no
    result for the query with its own key, ties go to the smaller key, and a query
    gets fewer than ``k`` rows only if there are no more. Vectors of unequal length
    are compared as if the shorter ended in zeros. A query that comes repeatedly is
    searched once; repeated candidates are results of their own. Scores must fit a
    long. Either table may be empty.
    """
    queries = queries.dropDuplicates([key])
    # Every tree meets every block of queries, which is the search asked for; only the k best per tree go on.
    trees = max(1, -(-vectors.count() // TREE))
    blocks = max(1, -(-queries.count() // QUERIES))
    sides = (vectors.withColumn("tree", F.pmod(F.xxhash64(key), F.lit(trees)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
             queries.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))))

    def rows(column: pd.Series, width: int) -> np.ndarray:
        out = np.zeros((len(column), width))
        for i, value in enumerate(column):
            out[i, :len(value)] = value
        return out

    def find(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            width = max(candidates[vector].map(len).max(), asked[vector].map(len).max(), 1)
            vectors, queries = rows(candidates[vector], width), rows(asked[vector], width)
            tree = build_tree(candidates[key].to_numpy(), vectors, whole=width * np.abs(vectors).max() * np.abs(queries).max() >= 1 << 53)
            query_ids = asked[key].to_numpy()
            for start in range(0, len(queries), TOGETHER):
                places, ids, scores = search(tree, query_ids[start:start + TOGETHER], queries[start:start + TOGETHER], k)
                found.append(pd.DataFrame({"query_id": query_ids[start + places], key: ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], key: [], "score": []}).astype("int64")

    partial = (sides[0].groupBy("tree", "block").cogroup(sides[1].groupBy("tree", "block"))
               .applyInPandas(find, f"query_id long, `{key}` long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return partial.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``key`` and ``vector``: floor(scale * x) of each component. Rows with a null or non-finite part are left out."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col(key).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias(key), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    vectors = keep(whole_vectors(read_table(spark, base_dir, "embeddings")), "vectors")
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
