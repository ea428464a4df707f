"""Word shingles of texts and their fast similarity sketches.

A sketch has one coordinate for each of ``size`` bins. In every round each shingle is placed in a
bin drawn by hash, and a bin keeps the smallest value of round number plus a hashed fraction. From
round ``size`` on, round ``size + b`` places every shingle in bin ``b``, so that every bin is
filled whatever the number of shingles. Two texts agree in each coordinate with a probability equal
to the Jaccard similarity of their shingle sets, and the share of equal coordinates is concentrated
about it as if the coordinates were independent.
"""

from __future__ import annotations

import math

import numpy as np

from tabspark.llm.text_arrays import Words, mix, slices

#: Words of a shingle.
SHINGLE_WORDS = 5

_PLACE = [np.uint64(x) for x in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F)]


def shingle_sets(texts: list[str], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    Words are compared with A-Z in lower case. A text of fewer than ``size`` words has its whole
    row of words as one shingle; a text without words has none.
    """
    out: list[np.ndarray] = []
    for first, last in slices(texts):
        read = Words(texts[first:last])
        hashes, begins = read.hashes, read.begins
        padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
        sums = np.zeros(len(hashes), np.uint64)
        for k in range(size):
            sums += padded[k: k + len(hashes)] * _PLACE[k % 5]
        full = mix(sums + np.uint64(size))
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= size:
                out.append(np.unique(full[a: b - size + 1]))
            elif b > a:
                with np.errstate(over="ignore"):
                    out.append(mix((hashes[a:b] * np.array(_PLACE[: b - a])).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a set that isn't empty, as 64-bit values."""
    empty = np.uint64(2**64 - 1)
    bins = np.full(size, empty, np.uint64)
    n = len(shingles)
    at_once = max(1, math.ceil(size * (math.log(size) + 2) / n))  # rounds that usually fill every bin
    done = 0
    while done < 2 * size and (done == 0 or bins.max() == empty):
        rounds = np.arange(done, min(done + at_once, 2 * size), dtype=np.uint64)
        h = mix(shingles[None, :] + mix(rounds + np.uint64(1))[:, None])
        place = np.where(rounds[:, None] < size, ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32), rounds[:, None] % np.uint64(size))
        np.minimum.at(bins, place.astype(np.intp).ravel(), ((rounds[:, None] << np.uint64(32)) | (h >> np.uint64(32))).ravel())
        done += len(rounds)
    return bins


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared, len(a) + len(b) - shared
