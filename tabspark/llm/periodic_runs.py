"""Stretches of a text that repeat themselves: maximal runs of words with a small period.

Whether a stretch repeats is a question of how far two places of a text agree. Difference-cover
sampling answers it fast: of every ``COVER_PERIOD`` places six are sampled, chosen so that any two
places meet samples after the same few steps. Only sampled suffixes are sorted. Two places are compared
word by word up to their samples, from where the smallest common prefix between the samples' ranks, a
look-up in a sparse table, tells how far they agree.

Runs are found on harmonic grids. A run of period ``q`` and at least ``2q`` more words covers a multiple
of ``q``, so for each period only every ``q``-th place is tried, about ``n log n`` places in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.text_arrays import Spans, slices

#: Places modulo 31 such that every distance modulo 31 lies between two of them.
COVER_PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
#: Fewest words of a run, and fewest repeats of its period.
SHORTEST, REPEATS = 24, 3
#: Words behind a tried place that agree in every run of these sizes.
SURELY_EQUAL = 9
#: Tried places that are extended together.
TOGETHER = 1 << 20


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Numbers in sorted order for pairs (or more) of numbers, equal for equal ones."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


class CommonExtensions:
    """How far two places of a row of symbols agree, forwards. The last symbol occurs only once."""

    def __init__(self, symbols: np.ndarray):
        n, v = len(symbols), COVER_PERIOD
        padded = np.concatenate([symbols, np.full(2 * v, -1, symbols.dtype)])
        # names[k] tells stretches of 2**k symbols apart.
        self.names = [_ranks(padded)]
        for k in range(4):
            name, step = self.names[-1], 1 << k
            self.names.append(_ranks(name, np.concatenate([name[step:], np.full(step, -1)])))
        steps = np.full((v, v), v, np.int64)  # from a place and a distance, both modulo v, to both samples
        for d in COVER:
            for e in COVER:
                at = (d - np.arange(v)) % v
                steps[np.arange(v), (e - d) % v] = np.minimum(steps[np.arange(v), (e - d) % v], at)
        self.steps = steps

        # Sampled places by residue, so that the next block of v symbols begins at the next entry.
        lanes = [np.arange(d, n + v, v) for d in COVER]
        places = np.concatenate(lanes)
        self.entry = np.full(n + 2 * v, -1, np.int64)
        self.entry[places] = np.arange(len(places))
        name = self.names[4]
        block = _ranks(name[places], name[np.minimum(places + v - 16, n + v)])
        block[np.cumsum([len(lane) for lane in lanes]) - 1] = len(places) + np.arange(len(lanes))  # lanes end apart
        ranks = [_ranks(block)]
        while ranks[-1].max() + 1 < len(places):
            step = 1 << (len(ranks) - 1)
            ranks.append(_ranks(ranks[-1], np.concatenate([ranks[-1][step:], np.full(min(step, len(places)), -1)])[: len(places)]))
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(places) - 1, np.int32)
        for k in reversed(range(len(ranks))):
            inside = np.maximum(left, right) < len(places)
            same = np.zeros(len(left), bool)
            same[inside] = ranks[k][left[inside]] == ranks[k][right[inside]]
            for moved in (left, right, common):
                moved[same] += 1 << k
        self.least = [common]  # least[k][i] is the smallest of 2**k neighbours' common blocks from i on
        while 2 << (len(self.least) - 1) <= len(common):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def _near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal symbols from ``i`` and ``j`` on, 31 at most."""
        found = np.zeros(len(i), np.int64)
        for k in (4, 3, 2, 1, 0):
            found += (self.names[k][i + found] == self.names[k][j + found]) * (1 << k)
        return found

    def length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal symbols from different places ``i`` and ``j`` on."""
        v = COVER_PERIOD
        out = self._near(i, j)
        steps = self.steps[i % v, (j - i) % v]
        far = np.flatnonzero(out >= steps)
        a, b = i[far] + steps[far], j[far] + steps[far]
        low, high = np.sort([self.rank[self.entry[a]], self.rank[self.entry[b]]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        blocks = np.empty(len(far), np.int64)
        for k in np.unique(level):
            those = level == k
            blocks[those] = np.minimum(self.least[k][low[those]], self.least[k][high[those] - (1 << k)])
        out[far] = steps[far] + blocks * v + self._near(a + blocks * v, b + blocks * v)
        return out


class Grid:
    """Some texts in one row, longest first, each followed by a word of its own."""

    def __init__(self, texts: list[np.ndarray], shortest: int):
        self.size, self.shortest = np.array([len(t) for t in texts]), shortest
        self.begins = np.concatenate([[0], np.cumsum(self.size + 1)])
        ends = 1 + max(int(t.max()) for t in texts) + np.arange(len(texts))
        self.words = np.concatenate([part for t, end in zip(texts, ends) for part in (t, [end])]).astype(np.int64)

    def tried(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each period the places on its grid behind which enough words come again one period later."""
        at = np.arange(len(self.words))
        ahead = Spans(self.words).hash(at, np.minimum(at + SURELY_EQUAL, len(at)))
        for q in range(1, int(self.size[0]) // REPEATS + 1):
            grid = ahead[: self.begins[np.searchsorted(-self.size, -max(self.shortest, REPEATS * q), "right")]: q]
            same = np.flatnonzero(grid[1:] == grid[:-1]) * q
            if len(same):
                yield q, same

    def text(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.begins, places, "right") - 1


def find_runs(texts: list[np.ndarray], shortest: int = SHORTEST) -> np.ndarray:
    """All runs of some rows of word numbers: ``text, start, length, period``, sorted.

    A run is a maximal stretch with smallest period ``q`` of at least ``max(shortest, 3q)`` words;
    ``shortest`` is 24 or more.
    """
    chosen = sorted((i for i, t in enumerate(texts) if len(t) >= shortest), key=lambda i: -len(texts[i]))
    if chosen:  # most texts repeat nothing, and need no sorting
        grid = Grid([texts[i] for i in chosen], shortest)
        repeating = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(grid.text(places)) for _, places in grid.tried())]))
        chosen = [chosen[i] for i in repeating.tolist()]
    if not chosen:
        return np.zeros((0, 4), np.int64)
    grid = Grid([texts[i] for i in chosen], shortest)
    n = len(grid.words)
    ahead, back = CommonExtensions(grid.words), CommonExtensions(np.append(grid.words[::-1], -2))

    def extended(tried: list[tuple[int, np.ndarray]]) -> np.ndarray:
        i, q = np.concatenate([places for _, places in tried]), np.repeat([q for q, _ in tried], [len(places) for _, places in tried])
        before = back.length(n - i, n - i - q)
        i, q, before = (part[before < q] for part in (i, q, before))  # a run is found once, from the first place tried in it
        length = before + ahead.length(i, i + q) + q
        return np.stack([i - before, length, q], 1)[length >= np.maximum(shortest, REPEATS * q)]

    found, tried, held = [np.zeros((0, 3), np.int64)], [], 0
    for q, places in grid.tried():
        tried.append((q, places))
        held += len(places)
        if held > TOGETHER:
            found.append(extended(tried))
            tried, held = [], 0
    if tried:
        found.append(extended(tried))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]]  # of equal stretches the one with the smallest period
    place = grid.text(runs[:, 0])
    runs = np.column_stack([np.array(chosen)[place], runs[:, 0] - grid.begins[place], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that stay when each run (``start, length, period``) is cut to its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(change)[:-1] > 0
    return b" ".join([w for w, d in zip(words, dropped.tolist()) if not d])


_RUNS = (
    "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, "
    "runs_sha256 string, collapsed_sha256 string, runs array<struct<start:long,length:long,period:long>>, collapsed string"
)


_NAMES = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256", "runs", "collapsed"]
_TYPES = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])), pa.string()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text and the text without their repeats, one row for each row of ``docs``.

    Words are what stands between space and ``\\t`` to ``\\r``. A run is a stretch of at least 24 words
    and three periods that no neighbouring word continues. Returns ``doc_id``; ``n_runs``; ``start``,
    ``length``, ``period`` and ``exponent_milli`` of the run with the most repeats (null without runs);
    digests of all runs and of the collapsed text; ``runs``; and ``collapsed``, the text with each run
    cut to its first period and its words joined by single spaces. ``collapsed`` is null without runs.

    Null texts count as empty. Ids can repeat or lack; every row is a document. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                words = [t.encode().split() for t in texts[lo:hi]]
                number, fresh = {}, count()
                rows = [np.fromiter((number.setdefault(w, next(fresh)) for w in some), np.int64, len(some)) for some in words]
                runs = find_runs(rows)
                upto = np.searchsorted(runs[:, 0], np.arange(len(words) + 1)).tolist()
                out = []
                for i, some in enumerate(words):
                    own = runs[upto[i]: upto[i + 1], 1:]
                    best, text = (None,) * 4, b" ".join(some)
                    collapsed = collapse(some, own) if len(own) else text
                    told = own.tolist()
                    if told:
                        most = max(told, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
                        best = (*most, 1000 * most[1] // most[2])
                    listed = "".join(f"{s},{n},{q}\n" for s, n, q in told)
                    out.append((len(told), *best, sha256(listed.encode()).hexdigest(), sha256(collapsed).hexdigest(),
                                [dict(zip(("start", "length", "period"), r)) for r in told], collapsed.decode() if told else None))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*out), _TYPES)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *columns], names=_NAMES)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(find, _RUNS)
