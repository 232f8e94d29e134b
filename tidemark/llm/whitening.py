"""Whitened vectors: centred, turned to their principal components and scaled to deviation 1.

Components come from Golub-Kahan-Lanczos bidiagonalisation. Each step multiplies the
centred rows X by a direction v and the outcome u by X transposed. With v and u kept
orthogonal to all earlier ones, X becomes a small bidiagonal matrix, whose singular
values and vectors give the deviations and components of X. A step is one pass over
the data; the driver holds vectors as long as one row, never a column of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import keep
from tidemark.session import read_table

#: Bytes of a block of rows.
BLOCK_BYTES = 4 << 20


class Components(NamedTuple):
    n: int  # rows
    sums: np.ndarray  # of each dimension, exact
    directions: np.ndarray  # a column for each component
    deviations: np.ndarray  # along the components, falling
    variance: float  # of all dimensions together


def whole_rows(table: DataFrame, vector: str, scale: int, shift: int) -> DataFrame:
    """``table`` with floor(scale * x) + shift for each entry x of ``vector``, without rows that lack a finite number."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.coalesce(usable, F.lit(False))).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def pack(table: DataFrame, key: str, vector: str, width: int, filler: int) -> DataFrame:
    """Blocks of rows: their ``keys``, and ``rows`` as 64-bit integers end to end. Short vectors end in ``filler``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_BYTES // (8 * width))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                lengths = part[1].value_lengths().to_numpy(zero_copy_only=False)
                rows = np.full((part.num_rows, width), filler, np.int64)
                rows[np.arange(width) < lengths[:, None]] = part[1].flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, part.num_rows], part[0]), pa.array([rows.tobytes()], pa.binary())],
                                                 ["keys", "rows"])

    return table.select(key, vector).mapInArrow(scan, f"keys array<{table.schema[key].dataType.simpleString()}>, rows binary")


def blocks_of(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for block in batch["rows"]:
        yield np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)


def add_up(blocks: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the vectors that ``work`` makes of each block."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for rows in blocks_of(batch, width):
                total = total + work(rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = blocks.select("rows").mapInArrow(scan, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean. Whole numbers are subtracted first, so that a far-off mean costs no digits."""
    return (rows - sums // n) - (sums % n) / n


def orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` without its part along the orthonormal ``basis``."""
    if basis:
        known = np.stack(basis)
        for _ in range(2):  # the second time removes what rounding left
            vector = vector - known.T @ (known @ vector)
    return vector


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, k: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest singular values of X and their right vectors (columns).

    ``multiply(w)`` returns the square length of u = Xw and the product of X
    transposed with u. As u is always made from rows of X, the vector w stands for
    it, and u is kept orthogonal to earlier ones through these products.

    Steps end when the wanted values are settled. A start from one direction finds
    a repeated value once only, so further starts, each orthogonal to all before,
    follow until one brings nothing new. At most ``width`` steps are made.
    """
    rng = np.random.default_rng(seed)
    right: list[np.ndarray] = []  # v of each step
    made: list[np.ndarray] = []  # w of each step, with u = Xw of length 1
    back: list[np.ndarray] = []  # X transposed with u
    matrix = np.zeros((width, width))
    beta, fresh, known = 0.0, 0, np.zeros(0)
    ahead = None
    while len(right) < width:
        j = len(right)
        if ahead is None:
            ahead, beta, fresh = orthogonal(rng.standard_normal(width), right), 0.0, 0
            ahead /= np.linalg.norm(ahead)
        right.append(ahead)
        w = ahead - (beta * made[-1] if beta else 0)
        for _ in range(2 if made else 0):
            w = w - np.stack(made).T @ (np.stack(back) @ w)
        square, product = multiply(w)
        alpha = np.sqrt(max(square, 0.0))
        if j:
            matrix[j - 1, j] = beta
        largest = max(alpha, np.abs(matrix).max())
        if alpha <= 1e-12 * largest or alpha == 0:  # X has nothing in this direction
            made.append(np.zeros(width))
            back.append(np.zeros(width))
            ahead = None
            continue
        matrix[j, j] = alpha
        made.append(w / alpha)
        back.append(product / alpha)
        ahead = orthogonal(back[-1] - alpha * right[-1], right)
        beta, fresh = float(np.linalg.norm(ahead)), fresh + 1
        left, values, _ = np.linalg.svd(matrix[:j + 1, :j + 1])
        if beta <= 1e-13 * values[0]:
            ahead = None
        else:
            ahead /= beta
        unsettled = (beta * np.abs(left[-1]) > 1e-14 * values[0])[:k]
        if len(values) >= k and fresh >= k and not unsettled.any():
            if len(known) and np.allclose(values[:k], known, rtol=1e-12, atol=0):
                break
            known, ahead = values[:k], None
    steps = len(right)
    _, values, turn = np.linalg.svd(matrix[:steps, :steps])
    return values[:k], np.stack(right).T @ turn[:k].T


def fit(blocks: DataFrame, width: int, k: int) -> Components | None:
    """The first ``k`` components of all rows, or None if there are no rows. Those without deviation are left out."""
    sums = add_up(blocks, width, lambda rows: np.append(rows.sum(axis=0), len(rows)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    total = float(add_up(blocks, width, lambda rows: np.array([(centred(rows, n, sums) ** 2).sum()]))[0])

    def multiply(w: np.ndarray) -> tuple[float, np.ndarray]:
        def work(rows: np.ndarray) -> np.ndarray:
            own = centred(rows, n, sums)
            u = own @ w
            return np.append(own.T @ u, u @ u)

        out = add_up(blocks, width, work)
        return out[-1], out[:-1]

    values, directions = bidiagonalise(multiply, width, min(k, width)) if total else (np.zeros(0), np.zeros((width, 0)))
    real = values > 1e-9 * max(values, default=0.0)
    return Components(n, sums, directions[:, real], values[real] / np.sqrt(n), total / n)


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Each row's place on the first ``k`` principal components, in deviations from the mean.

    Entries are rounded down to 1/``scale`` and moved by ``shift``, so that sums are
    exact. Returns a row per vector and component: ``key``, ``component`` (from 1,
    largest deviation first), ``n`` (rows fitted), ``deviation`` (n squared times the
    square distance to the mean, exact; null if no long can hold it), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (how
    far the result's covariance is from the identity at most).

    Vectors that are null or hold null, NaN or infinite entries are left out. Shorter
    vectors count as ending in zeros. Repeated rows and null keys are rows as any
    other. Components without deviation are left out, so equal vectors, a single one
    or an empty table give no rows. Other columns are not read.
    """
    rows = whole_rows(table.select(key, vector), vector, scale, shift)
    width = rows.agg(F.max(F.size(vector))).first()[0] or 0
    kind = table.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    found = None
    if width:
        blocks = keep(pack(rows, key, vector, width, shift), "blocks")
        found = fit(blocks, width, k)
    if found is None or not len(found.deviations):
        return table.sparkSession.createDataFrame([], schema)
    n, sums, directions, deviations, variance = found
    names, count = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"], len(deviations)

    def place(block: np.ndarray) -> np.ndarray:
        return centred(block, n, sums) @ directions / deviations

    def spread(block: np.ndarray) -> np.ndarray:
        own = place(block)
        return np.concatenate([(own.T @ own).ravel(), own.sum(axis=0)])

    moments = add_up(blocks, width, spread) / n
    mean = moments[count * count:]
    error = float(np.abs(moments[:count * count].reshape(count, count) - np.outer(mean, mean) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, block in zip(batch["keys"], blocks_of(batch, width)):
                m = len(block)
                rough = ((n * centred(block, n, sums)) ** 2).sum(axis=1)
                with np.errstate(over="ignore"):
                    exact = ((n * block - sums) ** 2).sum(axis=1)
                away = pa.array(exact, mask=rough > 9.2e18)
                each = np.repeat(np.arange(m), count)
                yield pa.RecordBatch.from_arrays([
                    keys.values.take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)), pa.array(np.full(m * count, n)),
                    away.take(pa.array(each)), pa.array(place(block).ravel()), pa.array(np.tile(deviations ** 2 / variance, m)),
                    pa.array(np.full(m * count, error))], names)

    return blocks.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components of all."""
    return whiten(read_table(spark, base_dir, "embeddings"))
