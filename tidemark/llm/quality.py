"""Text quality from a small convolutional network over bytes, in NumPy.

Each document is covered by overlapping chunks. A bank of learned filters slides
over the bytes of a chunk and keeps its strongest answer (max pooling). The mean
and the maximum of the chunks' answers over the whole document give one
probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import pieces, ranges, text_bytes
from tidemark.session import read_table

#: Bytes that a filter sees, and the number of filters.
WIDTH, FILTERS = 6, 12
#: Chunks are made of blocks of BLOCK bytes: CHUNK blocks each, a new one every STRIDE blocks.
BLOCK, CHUNK, STRIDE = 32, 6, 5


class Network(NamedTuple):
    filters: np.ndarray  # WIDTH x 256 x FILTERS: what byte b at offset k adds to each filter
    bias: np.ndarray  # FILTERS
    output: np.ndarray  # weights of the means, of the maxima, of the emptiness, and the constant


class Layout(NamedTuple):
    data: np.ndarray  # the texts, each from a new block on and followed by zeros
    owner: np.ndarray  # document of each chunk
    first: np.ndarray  # first block of each chunk
    last: np.ndarray  # block after each chunk
    empty: np.ndarray  # share of a document's first chunk that it leaves empty


def lay_out(texts: pa.Array) -> Layout:
    data, bounds = text_bytes(texts)
    lengths = np.diff(bounds)
    blocks = -(-(lengths + WIDTH) // BLOCK)
    start = np.cumsum(blocks) - blocks
    padded = np.zeros((int(blocks.sum()) + 1) * BLOCK, np.uint8)
    padded[ranges(start * BLOCK, lengths)] = data
    count = np.maximum(1, -(-(blocks - (CHUNK - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(lengths)), count)
    first = start[owner] + STRIDE * ranges(np.zeros(len(count), np.int64), count)
    return Layout(padded, owner, first, np.minimum(first + CHUNK, (start + blocks)[owner]),
                  np.maximum(0, 1 - lengths / (CHUNK * BLOCK)))


def answers(filters: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Answers of the filters at every byte, some blocks at a time: blocks x BLOCK x FILTERS."""
    tables = [(filters[k][:, None] + filters[k + 1][None]).reshape(1 << 16, -1) for k in range(0, WIDTH, 2)]
    size = 1024 * BLOCK
    for low in range(0, len(data) - BLOCK, size):
        part = data[low:min(low + size, len(data) - BLOCK) + WIDTH].astype(np.intp)
        pairs = part[:-1] << 8 | part[1:]
        n = len(part) - WIDTH
        out = np.take(tables[0], pairs[:n], axis=0, mode="clip")
        for k, table in enumerate(tables[1:], 1):
            out += np.take(table, pairs[2 * k:2 * k + n], axis=0, mode="clip")
        yield out.reshape(-1, BLOCK, out.shape[1])


def strongest(answer: np.ndarray) -> np.ndarray:
    """Maximum over the bytes of each block, by halves."""
    while answer.shape[1] > 1:
        half = answer.shape[1] // 2
        answer = np.maximum(answer[:, :half], answer[:, half:])
    return answer[:, 0]


def per_chunk(blocks: np.ndarray, layout: Layout) -> np.ndarray:
    """Maximum over the blocks of each chunk."""
    out = blocks[layout.first]
    for i in range(1, CHUNK):
        np.maximum(out, blocks[np.minimum(layout.first + i, layout.last - 1)], out=out)
    return out


def combine(active: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each document from the answers of its chunks, its number of chunks, and its maxima."""
    count = np.bincount(layout.owner)[:, None]
    first = np.cumsum(count) - count[:, 0]
    top = np.maximum.reduceat(active, first)
    return np.concatenate([np.add.reduceat(active, first) / count, top, layout.empty[:, None]], axis=1), count, top


def probability(output: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ output[:-1] + output[-1], -30, 30)))


def predict(net: Network, texts: pa.Array) -> np.ndarray:
    """Probability that each text is good."""
    layout = lay_out(texts)
    blocks = np.concatenate([strongest(part) for part in answers(net.filters, layout.data)])
    features, _, _ = combine(np.maximum(per_chunk(blocks, layout) + net.bias, 0), layout)
    return probability(net.output, features)


def fit(texts: list[str], good: list[int], epochs: int = 25, batch: int = 48, rate: float = 0.01, seed: int = 5) -> Network:
    """Train with Adam on the cross entropy; classes weigh the same. Equal input gives an equal network."""
    rng = np.random.default_rng(seed)
    truth = np.asarray(good, np.float32)
    weight = np.where(truth == 1, 0.5 / max(truth.mean(), 1e-6), 0.5 / max(1 - truth.mean(), 1e-6))
    net = [rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
           rng.normal(0, 0.1, 2 * FILTERS + 2).astype(np.float32)]
    moment = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    order, step = np.arange(len(texts)), 0
    for epoch in range(epochs):
        rng.shuffle(order)
        for low in range(0, len(order), batch):
            picked = order[low:low + batch]
            layout = lay_out(pa.array([texts[i] for i in picked], pa.string()))
            blocks, places = [], []
            for answer in answers(net[0], layout.data):
                blocks.append(strongest(answer))
                places.append((answer == blocks[-1][:, None]).argmax(axis=1))
            blocks, places = np.concatenate(blocks), np.concatenate(places)
            raw = per_chunk(blocks, layout)
            active = np.maximum(raw + net[1], 0)
            features, count, top = combine(active, layout)
            error = (probability(net[2], features) - truth[picked]) * weight[picked] / len(picked)
            # Back through the pooling: a chunk's mean share, and the full maximum where the chunk held it.
            back = error[:, None] * net[2][None, :2 * FILTERS]
            slope = (back[:, :FILTERS] / count)[layout.owner] + np.where(active == top[layout.owner], back[:, FILTERS:][layout.owner], 0)
            slope = np.where(active > 0, slope, 0)
            at = np.zeros(raw.shape, np.int64)  # the byte where each filter answered most
            for i in reversed(range(CHUNK)):
                block = np.minimum(layout.first + i, layout.last - 1)
                at = np.where(blocks[block] == raw, block[:, None] * BLOCK + places[block], at)
            filters = np.stack([
                np.bincount((layout.data[at + k].astype(np.int64) * FILTERS + np.arange(FILTERS)).ravel(), slope.ravel(), 256 * FILTERS)
                for k in range(WIDTH)])
            slopes = [filters.reshape(net[0].shape), slope.sum(axis=0), np.append(error @ features, error.sum())]
            step += 1
            pace = rate * (1 - 0.9 * epoch / epochs)
            for i, g in enumerate(slopes):
                m, v = moment[i]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                net[i] = (net[i] - pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return Network(*net)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          per_class: int = 700, longest: int = 20_000) -> Network | None:
    """Fit on at most ``per_class`` labelled documents of up to ``longest`` characters from each class.

    The sample is drawn by a hash of the key, so it is the same in every run.
    None if either class is missing.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("good"))
    counts = {r["good"]: r["count"] for r in marked.groupBy("good").count().collect()}
    if set(counts) != {0, 1}:
        return None
    place = F.crc32(F.concat_ws(":", F.lit("sample"), F.col(key).cast("string")).cast("binary")) / (1 << 32)
    share = F.when(F.col("good") == 1, F.lit(2 * per_class / counts[1])).otherwise(F.lit(2 * per_class / counts[0]))
    rows = (docs.where(F.length(text).between(1, longest)).select(key, F.col(text).alias("content"))
            # The sample has about 4 * per_class rows, however many labels there are.
            .join(F.broadcast(marked.where(place < share)), key).select("content", "good").distinct().collect())
    rows = sorted(rows, key=lambda row: (crc32(row["content"].encode()), row["content"], row["good"]))
    sample = [row for good in (0, 1) for row in [r for r in rows if r["good"] == good][:per_class]]
    if {row["good"] for row in sample} != {0, 1}:
        return None
    return fit([row["content"] for row in sample], [row["good"] for row in sample])


def score(docs: DataFrame, net: Network | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key`` and ``score``, the probability that the whole text is good.

    A null text counts as empty. Without a network every score is 0.5. Repeated
    rows and null keys come out as they went in; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            scores = predict(net, batch[1]) if net else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scores.astype(np.float64))], [key, "score"])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, score double")


def keep_good(docs: DataFrame, net: Network | None, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Rows of ``docs`` whose text is good with a probability of at least ``threshold``, all columns as they were.

    A null text counts as empty. Without a network every row stays.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            yield batch.filter(pa.array(predict(net, batch[text]) >= threshold))

    return docs.mapInArrow(scan, docs.schema) if net else docs


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    net = train(docs.where(~held_out()), read_table(spark, base_dir, "labels"))
    return score(docs, net).select("doc_id", held_out().alias("held_out"), "score",
                                   (F.col("score") >= threshold).cast("int").alias("predicted"))
