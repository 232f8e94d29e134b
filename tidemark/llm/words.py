"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time.
STEP = 1 << 20
BASE = 0x5851F42D4C957F2D


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


FORWARD, BACKWARD = powers(BASE, STEP), powers(pow(BASE, -1, 1 << 64), STEP)


def words_of(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every word.

    ``data`` holds the bytes of all documents, which begin at ``bounds``. ``letters``
    gives each byte its value within a word, as unsigned 64-bit integer, or 0 if it
    separates words. A word is hashed whole, however long it is.
    """
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    documents, hashes, so_far = [], [], 0
    for low in range(0, len(data), STEP):
        values = letters[data[low:low + STEP]]
        inside = values > 0
        joined = inside[1:] & inside[:-1] & ~first[low + 1:low + len(values)]  # to the byte before
        starts = np.flatnonzero(inside & ~np.append(False, joined))
        ends = np.flatnonzero(inside & ~np.append(joined, False)) + 1
        if not len(starts):
            continue
        sums = np.append(np.uint64(0), np.cumsum(values * FORWARD[:len(values)]))
        found = (sums[ends] - sums[starts]) * BACKWARD[starts]
        lengths = ends - starts
        if low and starts[0] == 0 and letters[data[low - 1]] and not first[low]:  # the last word goes on
            hashes[-1][-1:] += found[:1] * np.uint64(pow(BASE, so_far, 1 << 64))
            lengths[0] += so_far
            starts, found = starts[1:], found[1:]
        so_far = int(lengths[-1])
        if len(starts):
            hashes.append(found)
            documents.append(np.searchsorted(bounds, starts + low, "right") - 1)
    return (np.concatenate(documents), mix(np.concatenate(hashes))) if documents else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
