"""Byte-level BPE encoding and decoding in batches.

The words of a batch lie as symbols in one flat array. In each round every word
merges its lowest-rank pair; pairs are looked up by binary search over the sorted
pair keys of the vocabulary. Words seen before come from a store of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import pieces, ranges, text_bytes
from tidemark.session import read_table

#: How byte-level vocabularies split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers before it starts afresh.
REMEMBERED = 300_000
NONE = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    byte_ids: np.ndarray  # id of each single byte
    pairs: np.ndarray  # sorted keys left << 32 | right
    ranks: np.ndarray  # of each pair
    merged: np.ndarray  # id that each pair becomes
    tokens: np.ndarray  # bytes of all tokens end to end
    bounds: np.ndarray  # where each id's bytes begin; one more at the end
    special: dict[str, int]  # texts that are one token wherever they occur
    longest: int  # bytes of the longest token that merges make
    digest: str  # of the file


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves, others from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file of the tokenizers library."""
    with open(path, "rb") as file:
        raw = file.read()
    content = json.loads(raw)
    letters = byte_letters()
    ids = content["model"]["vocab"]
    spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
    longest = max(map(len, spelled.values()))
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    spelled |= {i: token.encode() for token, i in special.items()}
    byte_ids = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        byte_ids[byte] = ids[letter]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    parts = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    return Vocabulary(byte_ids, keys[order], order.astype(np.int64), merged[order], np.frombuffer(b"".join(parts), np.uint8),
                      np.concatenate([[0], np.cumsum([len(p) for p in parts])]), special, longest,
                      hashlib.sha256(raw).hexdigest())


def lowest_around(ranks: np.ndarray, reach: int) -> np.ndarray:
    """Minimum over the places up to ``reach`` to either side."""
    size = 2 * reach + 1
    padded = np.full(-(-(len(ranks) + 2 * reach) // size) * size + size, NONE)
    padded[reach:reach + len(ranks)] = ranks
    rows = padded.reshape(-1, size)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:len(ranks)], forward[size - 1:size - 1 + len(ranks)])


def look_up(vocabulary: Vocabulary, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Entry of the pair that begins at each of the places ``at``; -1 if it never merges or leaves its word."""
    after = np.minimum(at + 1, len(symbols) - 1)
    keys = symbols[at] << 32 | symbols[after]
    entry = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where((vocabulary.pairs[entry] == keys) & (word[at] == word[after]) & (after > at), entry, -1)


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and how many each word has."""
    data, bounds = text_bytes(pa.array(words, pa.string()))
    symbols = vocabulary.byte_ids[data]
    word = np.repeat(np.arange(len(words)), np.diff(bounds))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    entry = look_up(vocabulary, symbols, word, np.arange(len(symbols)))
    while len(symbols):
        ranks = np.where(entry < 0, NONE, vocabulary.ranks[entry])
        start = np.flatnonzero(np.diff(word, prepend=-1))
        size = np.diff(start, append=len(word))
        lowest = np.minimum.reduceat(ranks, start)
        merge = (ranks == np.repeat(lowest, size)) & (entry >= 0)
        if size.max() > 4 * vocabulary.longest:
            # No token grows longer than the longest, so a merge further away cannot reach this pair:
            # very long words merge in many places at once.
            # Equal pairs that overlap pair up from the start of their run, so they wait for all before them in it.
            place = np.arange(len(ranks))
            free = (ranks == lowest_around(ranks, vocabulary.longest)) & (entry >= 0)
            start_of_run = np.maximum.accumulate(np.where(np.diff(ranks, prepend=-1) != 0, place, 0))
            merge |= free & (np.maximum.accumulate(np.where(free, -1, place)) < start_of_run)
        places = np.flatnonzero(merge)
        # Of pairs that overlap, as in "aaa", every other one merges, from the left.
        run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        offset = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
        places = places[offset % 2 == 0]
        symbols[places] = vocabulary.merged[entry[places]]
        changed = np.zeros(len(symbols) + 1, bool)
        changed[places] = changed[places - 1] = True  # before the first place lies the spare last element
        left = np.ones(len(symbols), bool)
        left[places + 1] = False
        # The right half of a merged pair may have been the left of the next one: that pair is looked up anew.
        over = np.repeat(lowest == NONE, size)
        done.append((word[over], symbols[over]))
        left &= ~over
        changed[:-2] |= ~left[1:] & changed[1:-1]
        symbols, word, entry, changed = symbols[left], word[left], entry[left], changed[:-1][left]
        at = np.flatnonzero(changed)
        entry[at] = look_up(vocabulary, symbols, word, at)
    owner = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
    ids = np.concatenate([i for _, i in done]) if done else np.zeros(0, np.int64)
    return ids[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(words))


class Encoder:
    """Encodes texts one batch after the other and remembers their words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS)
        self.special = vocabulary.special and regex.compile(
            "(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)
        special = self.vocabulary.special
        self.learn(list(special), np.array(list(special.values()), np.uint32), np.ones(len(special), np.int64))

    def learn(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def split(self, text: str) -> list[str]:
        if not self.special or not any(token in text for token in self.vocabulary.special):
            return self.words.findall(text)
        return [word for part in self.special.split(text)
                for word in ([part] if part in self.vocabulary.special else self.words.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text."""
        words: list[str] = []
        last = [0]
        for text in texts:
            words += self.split(text)
            last.append(len(words))
        if len(self.place) > REMEMBERED:
            self.forget()
        fresh = list(set(words).difference(self.place))
        if fresh:
            self.learn(fresh, *merge_words(self.vocabulary, fresh))
        at = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        size = np.diff(self.bounds)[at]
        ids = self.ids[ranges(self.bounds[at], size)]
        return ids, np.concatenate([[0], np.cumsum(size)])[last]


_encoders: dict[str, Encoder] = {}


def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """The encoder that this worker process has used for the vocabulary, so that later tasks know its words."""
    if vocabulary.digest not in _encoders:
        _encoders.clear()
        _encoders[vocabulary.digest] = Encoder(vocabulary)
    return _encoders[vocabulary.digest]


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key`` and ``ids``, the token ids of the whole text as little-endian 32-bit integers.

    A null text counts as empty and has no tokens. Repeated rows and null keys
    come out as they went in; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary)
        for batch in pieces(batches, text, 2 << 20):
            ids, bounds = encoder.encode([value.as_py() or "" for value in batch[1]])
            packed = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch[0], packed.cast(pa.binary())], [key, "ids"])

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {kind}, ids binary")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` with one more column, ``decoded``: the text that ``ids`` spell.

    Bytes that are no UTF-8 become replacement characters; ids outside the
    vocabulary spell nothing, and null ids decode to an empty text.
    """
    schema = tokens.drop("decoded").schema.add("decoded", "string")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "ids", 4 << 20):
            packed = [value.as_py() or b"" for value in batch["ids"]]
            ids = np.frombuffer(b"".join(packed), "<u4").astype(np.int64)
            ids = np.where(ids < len(vocabulary.bounds) - 1, ids, len(vocabulary.bounds) - 1)
            size = np.append(np.diff(vocabulary.bounds), 0)[ids]
            data = vocabulary.tokens[ranges(vocabulary.bounds[ids], size)].tobytes()
            ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])])]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return tokens.drop("decoded").mapInArrow(scan, schema)


def default_vocabulary() -> str:
    """Path of the English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document: their number, a digest of the ids, and a digest of the text they decode to."""
    vocabulary = load_vocabulary(vocabulary_path or default_vocabulary())
    tokens = decode(encode(read_table(spark, base_dir, "documents"), vocabulary), vocabulary)
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
