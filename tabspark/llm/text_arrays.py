"""Texts of an Arrow batch as flat NumPy arrays, for work on all their words at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Characters that are worked on together; one longer text is taken whole.
SLICE_CHARS = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Its inverse modulo 2**64.
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cuts a list of texts into runs ``[first, last)`` of about ``chars`` characters."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Record batches of whole texts in smaller ones, so that fewer texts are held as Python objects."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every bit of the input reaches every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The finaliser's value of every byte.
_DRAWN = mix(np.arange(256, dtype=np.uint64) + _ODD)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n + 1, _ODD), np.full(n + 1, _ODD_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Spans:
    """Hashes of any substrings of one array of symbols (bytes or code points)."""

    def __init__(self, symbols: np.ndarray):
        n = 1 << max(10, int(len(symbols)).bit_length())
        up, self.down = _powers(n)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        drawn = _DRAWN[symbols] if symbols.dtype == np.uint8 else mix(symbols.astype(np.uint64) + _ODD)
        np.cumsum(np.multiply(drawn, up[: len(symbols)], out=drawn), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of ``symbols[start:end]``, the same wherever it stands."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """All words of some texts in order: runs of characters other than space and ``\\t`` to ``\\r``.

    Word ``i`` is ``flat[start[i]:end[i]]`` in UTF-8 with the hash ``hashes[i]``; text ``k`` has
    the words ``begins[k]`` to ``begins[k + 1]``. ``lower`` reads A-Z as a-z.
    """

    def __init__(self, texts: list[str], lower: bool = True, longest: int | None = None):
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.flat = np.frombuffer(b" " + b" ".join(data) + b" ", np.uint8)
        if lower:
            self.flat = _LOWER[self.flat]
        space = _SPACE[self.flat]
        turns = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.start, self.end = turns[::2], turns[1::2]
        if longest and len(turns) and (self.end - self.start).max() > longest:  # longer words are cut up
            parts = -(-(self.end - self.start) // longest)
            place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            self.start, self.end = np.repeat(self.start, parts) + place * longest, np.repeat(self.end, parts)
            self.end = np.minimum(self.start + longest, self.end)
        self.begins = np.searchsorted(self.start, np.cumsum([1, *(len(d) + 1 for d in data)]))
        self.hashes = Spans(self.flat).hash(self.start, self.end)


class Memo:
    """Remembers a row of numbers for each string that was worked on, by its hash.

    There is one place for each value of the hash's last bits, held by the latest string that fell
    there, so a worker's memory stays bounded.
    """

    def __init__(self, width: int, bits: int = 20):
        self.keys = np.zeros(1 << bits, np.uint64)
        self.table = np.zeros((1 << bits, width), np.float32)

    def __reduce__(self):  # it is sent to workers empty
        return Memo, (self.table.shape[1], len(self.keys).bit_length() - 1)

    def rows(self, hashes: np.ndarray, work) -> np.ndarray:
        """One row for each of some distinct hashes; ``work(missing)`` gives those of the places that are new."""
        place = (hashes & np.uint64(len(self.keys) - 1)).astype(np.intp)
        out = self.table[place]
        missing = np.flatnonzero(self.keys[place] != hashes)
        if len(missing):
            out[missing] = work(missing)
            self.keys[place[missing]] = hashes[missing]
            self.table[place[missing]] = out[missing]
        return out


def text_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of the words' rows ``values`` for each text; zeros for texts without words."""
    out = np.zeros((len(begins) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(begins))
    if len(filled):
        out[filled] = np.add.reduceat(values, begins[filled], axis=0)
    return out
