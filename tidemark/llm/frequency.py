"""In how many documents each shingle of a corpus occurs.

Shingles are hashed features: their hashes give them one of 2 ** 24 places, and the
documents of each place are counted. So every shingle has a count, however large the
corpus is, and the table of all counts is small enough for every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.columns import pieces
from tidemark.llm.words import STEP

#: Bits of a place, and those of them that tell places of one part from each other.
PLACE, WITHIN = 24, 16
#: Shingles that are reported together.
REPORTED = 1 << 22


def count_places(docs: DataFrame, text: str, places_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """For each place 8 times the binary logarithm of its count, rounded; 0 for a place with one document or none.

    ``places_of`` gives the places of the distinct shingles of every text.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            place = np.sort(np.concatenate(waiting))
            bounds = np.searchsorted(place, np.arange((1 << PLACE - WITHIN) + 1, dtype=np.uint32) << np.uint32(WITHIN))
            within, parts = place.astype(np.uint16), np.flatnonzero(np.diff(bounds))
            return pa.RecordBatch.from_arrays([pa.array(parts), pa.array([within[bounds[i]:bounds[i + 1]].tobytes() for i in parts], pa.binary())], ["part", "places"])
        waiting, size = [], 0
        for batch in pieces(batches, text, STEP):
            waiting.append(places_of(batch[0]).astype(np.uint32))
            size += len(waiting[-1])
            if size >= REPORTED:
                yield report()
                waiting, size = [], 0
        if size:
            yield report()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places in zip(batch["part"].to_pylist(), batch["places"]):
                total = totals.setdefault(part, np.zeros(1 << WITHIN, np.uint32))
                total += np.bincount(np.frombuffer(places.as_py(), np.uint16), minlength=1 << WITHIN).astype(np.uint32)
        for part, total in totals.items():
            level = np.round(8 * np.log2(np.maximum(total, 1))).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([level.tobytes()], pa.binary())], ["part", "levels"])

    levels = np.zeros((1 << PLACE - WITHIN, 1 << WITHIN), np.uint8)
    reports = docs.select(text).mapInArrow(scan, "part long, places binary").repartition("part")
    for part, level in reports.mapInArrow(add, "part long, levels binary").collect():
        levels[part] = np.frombuffer(level, np.uint8)
    return levels.ravel()
