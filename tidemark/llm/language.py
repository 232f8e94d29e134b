"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. For each position of the code a
binary classifier over byte n-grams tells the languages with +1 from those with
-1. A text gets the language whose codeword loses least against the classifiers'
answers, each weighed by how reliable it was in training; a text whose two best
codewords lose nearly the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import pieces, text_bytes
from tidemark.session import read_table

UNKNOWN = "und"
#: Slots for hashed n-grams of each length.
SLOTS = 1 << 16
SIZES = (3, 4)

# Letters in lower case, other ASCII characters as one space, bytes above ASCII as they are.
FOLD = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256)], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    code: np.ndarray  # languages x bits, +1 or -1
    weights: np.ndarray  # n-gram slots x bits: log odds of +1
    trust: np.ndarray  # per bit


def ngram_slots(data: np.ndarray) -> list[np.ndarray]:
    """Per n-gram length, the slot of the n-gram that begins at each byte (zeros follow the end)."""
    folded = np.concatenate([FOLD[data], np.zeros(max(SIZES), np.uint32)])
    out = []
    for k, size in enumerate(SIZES):
        mixed = np.zeros(len(data), np.uint32)
        for i in range(size):
            mixed = (mixed + folded[i:i + len(data)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        out.append((mixed & np.uint32(SLOTS - 1)).astype(np.int64) + k * SLOTS)
    return out


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Distinct codewords: all ways to split up to five languages, else random splits into halves."""
    if n <= 5:
        rows = [[1 if i == 0 or (split >> (i - 1)) & 1 else -1 for i in range(n)] for split in range(2 ** max(n - 1, 0) - 1)]
        return np.array(rows or [[1] * n], np.float32).T
    bits = 10 * int(np.ceil(np.log2(n)))
    rng = np.random.default_rng(seed)
    return np.array([rng.permutation(np.where(np.arange(n) < n // 2, 1, -1)) for _ in range(bits)], np.float32).T


def bit_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum of the log odds of all n-grams of each text, a column per bit."""
    data, bounds = text_bytes(texts)
    out = np.zeros((len(texts), weights.shape[1]), np.float64)
    step = 1 << 16
    for low in range(0, len(data), step):  # long texts are summed in parts
        part = data[low:low + step + max(SIZES)]
        n = min(step, len(data) - low)
        score = sum(weights[slots[:n]] for slots in ngram_slots(part))
        rows = np.arange(np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, low + n, "left"))
        rows = rows[bounds[rows + 1] > np.maximum(bounds[rows], low)]
        out[rows] += np.add.reduceat(score, np.maximum(bounds[rows] - low, 0), axis=0, dtype=np.float64)
    return out


def fit(texts: list[str], languages: list[str]) -> Model:
    """Count the n-grams of each language and turn the counts into log odds for each bit of the code."""
    names = sorted(set(languages))
    code = codewords(len(names))
    counts = np.zeros((len(names), len(SIZES) * SLOTS))
    for i, name in enumerate(names):
        data, _ = text_bytes(pa.array([t for t, lang in zip(texts, languages) if lang == name], pa.string()))
        for slots in ngram_slots(data):
            counts[i] += np.bincount(slots, minlength=counts.shape[1])
    shares = [(counts[:, k * SLOTS:(k + 1) * SLOTS] + 0.05) for k in range(len(SIZES))]
    shares = np.concatenate([s / s.sum(axis=1, keepdims=True) for s in shares], axis=1)
    side = lambda sign: np.stack([shares[code[:, b] == sign].mean(axis=0) if (code[:, b] == sign).any() else
                                  shares.mean(axis=0) for b in range(code.shape[1])], axis=1)
    weights = (np.log(side(1)) - np.log(side(-1))).astype(np.float32)
    scores = bit_scores(pa.array(texts, pa.string()), weights)
    truth = code[[names.index(lang) for lang in languages]]
    return Model(names, code, weights, np.clip((scores * truth > 0).mean(axis=0), 0.01, 1))


def predict(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the best language, its share of the belief (0 to 1), and the lead over the next one."""
    scores = bit_scores(texts, model.weights)
    loss = np.stack([(np.logaddexp(0, -scores * word) * model.trust).sum(axis=1) for word in model.code], axis=1)
    belief = np.exp(-(loss - loss.min(axis=1, keepdims=True)) / max(1, model.code.shape[1] / 2))
    belief /= belief.sum(axis=1, keepdims=True)
    best = belief.argmax(axis=1)
    ordered = np.sort(belief, axis=1)
    lead = ordered[:, -1] - (ordered[:, -2] if belief.shape[1] > 1 else 0)
    return best, belief[np.arange(len(best)), best], lead


def train(docs: DataFrame, text: str = "text", language: str = "lang", per_language: int = 400) -> Model | None:
    """Fit on at most ``per_language`` rows of every language.

    The sample is drawn by a hash of the text, so it is the same in every run.
    Null languages and empty texts are left out. None if nothing is left.
    """
    known = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(language, text)
    counts = {r[0]: r[1] for r in known.groupBy(language).count().orderBy(F.desc("count"), language).collect()}
    if not counts:
        return None
    # The share keeps about twice the rows wanted; the exact number is cut below.
    share = F.element_at(F.create_map(*(F.lit(x) for name, n in counts.items()
                                        for x in (name, min(1.0, 2 * per_language / n + 20 / n)))), F.col(language))
    place = (F.xxhash64(text) % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    rows = known.where(place < share).distinct().collect()
    by_name: dict[str, list[str]] = {}
    for name, content in sorted(rows, key=lambda row: (crc32(row[1].encode()), row)):
        by_name.setdefault(name, []).append(content)
    sample = [(content, name) for name, own in by_name.items() for content in own[:per_language]]
    return fit([content for content, _ in sample], [name for _, name in sample])


def identify(docs: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text", lead: float = 0.2) -> DataFrame:
    """Per row of ``docs``: ``key``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    The whole text counts. A text that is null or has no letter gets ``und`` with
    score 0, as does every text when there is no model. Repeated rows and null
    keys come out as they went in; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            known = [model is not None and any(map(str.isalpha, value.as_py() or "")) for value in batch[1]]
            names, scores, unsure = [UNKNOWN] * len(known), np.zeros(len(known)), np.ones(len(known), bool)
            if any(known):
                best, belief, ahead = predict(model, batch[1])
                names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                scores, unsure = np.where(known, belief, 0.0), ~np.array(known) | (ahead < lead)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(names, pa.string()), pa.array(scores), pa.array(unsure)],
                                             [key, "lang_pred", "score", "ambiguous"])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents and marked where held out."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
