"""Removal of passages that stood earlier in the corpus, by sorting suffixes compared through hashes.

A string of ``LENGTH`` bytes is a repeat if it also starts earlier: in a document with a smaller id, or
earlier in the same one. Every byte that a repeat covers is removed.

Texts are too many to sort whole. Each string has a core, its ``CORE`` bytes with the smallest hash, so
equal strings have equal cores at equal places. Strings that follow each other mostly share theirs and
form one stretch of text. Digests of stretches settle most: the first of equal stretches is new, the
others repeat it, and a core in one kind of stretch only needs no more work. Where a core stands in
different stretches, these are brought together and the suffixes that begin in them are sorted. Prefix
sums of a polynomial hash tell whether two substrings are equal, so a binary search finds how far two
suffixes agree, and a merge sort needs few comparisons. What is found equal is then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabspark.llm.text_arrays import Spans, few_rows, mix, slices
from tabspark.llm.token_alignment import expand

#: Bytes of a repeated string, and of its core.
LENGTH, CORE = 100, 32
#: Kinds of stretches around one core that are sorted in one task; strings of more common cores are grouped one by one.
CROWD = 20_000
#: Stretches that are sorted together, if their cores have no more.
BLOCK = 4_000
#: Bytes whose cores are searched together, if no text is longer.
SLICE_CHARS = 250_000
#: Digests of sent stretches that a task remembers (a power of two).
SENT = 1 << 18

# ``shape`` holds the number of strings, times 256, and the place of the core: whoever reads rows of
# stretches needs all columns, so that one shuffle serves all.
_STRETCHES = "key long, digest long, doc long, start int, shape int"


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` neighbours, the first of equal ones."""
    place, covered = np.arange(len(values)), 1
    while covered < width and len(place):
        step = min(covered, width - covered)
        a, b = place[:-step], place[step:]
        place = np.where(values[a] <= values[b], a, b)
        covered += step
    return place


def stretches(flat: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches of some texts laid end to end: key and digest, first string, number of strings, and the core's place in it."""
    spans, at = Spans(flat), np.arange(max(0, len(flat) - CORE + 1))
    cores = spans.hash(at, at + CORE)
    core = smallest_ahead(cores, LENGTH - CORE + 1)[: max(0, len(flat) - LENGTH + 1)]
    string = np.arange(len(core))
    string = string[string + LENGTH <= np.repeat(begins[1:], np.diff(begins))[: len(core)]]  # not over the end of a text
    core = core[string]
    first = np.flatnonzero(np.diff(core, prepend=-1))
    start, n, core = string[first], np.diff(np.append(first, len(string))), core[first]
    return cores[core], spans.hash(start, start + n + LENGTH - 1), start, n, core - start


def send_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch of the texts (``doc, text``), but for later ones that this task sent before."""
    digests, owners = np.zeros(SENT, np.uint64), np.zeros(SENT, np.int64)
    for batch in few_rows(batches):
        rows = sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        texts = [t.encode() for _, t in rows]
        for lo, hi in slices(texts, SLICE_CHARS):
            ids, begins = np.array([d for d, _ in rows[lo:hi]]), np.concatenate([[0], np.cumsum([len(t) for t in texts[lo:hi]])])
            key, digest, start, n, lead = stretches(np.frombuffer(b"".join(texts[lo:hi]), np.uint8), begins)
            owner = np.searchsorted(begins, start, "right") - 1
            first = np.sort(np.unique(digest, return_index=True)[1])
            slot = (digest[first] & np.uint64(SENT - 1)).astype(np.intp)
            new = (digests[slot] != digest[first]) | (ids[owner[first]] <= owners[slot])
            first, slot = first[new], slot[new]
            digests[slot], owners[slot] = digest[first], ids[owner[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[first].view(np.int64)), pa.array(digest[first].view(np.int64)), pa.array(ids[owner[first]]),
                 *(pa.array(c[first].astype(np.int32)) for c in (start - begins[owner], n * 256 + lead))],
                names=["key", "digest", "doc", "start", "shape"])


class Suffixes:
    """Suffixes of a row of bytes, compared on their first ``LENGTH`` bytes."""

    def __init__(self, flat: np.ndarray):
        self.flat, self.spans = flat, Spans(flat)
        self.words = np.lib.stride_tricks.as_strided(np.append(flat, np.zeros(8, np.uint8)).view(), (len(flat) + 1, 8), (1, 1))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal bytes from ``a`` and ``b`` on, ``LENGTH`` at most: a binary search over hashes."""
        found, step = np.zeros(len(a), np.int64), 1 << (LENGTH.bit_length() - 1)
        while step:
            able = np.flatnonzero(found + step <= LENGTH)
            x, y = a[able] + found[able], b[able] + found[able]
            found[able] += (self.spans.hash(x, x + step) == self.spans.hash(y, y + step)) * step
            step >>= 1
        return found

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; ``ties`` is the answer for equal ones."""
        out, equal = ties.copy(), self.whole[a] == self.whole[b]
        differ = np.flatnonzero(~equal)
        x, y = a[differ], b[differ]
        n = self.common(x, y)
        n[n == LENGTH] = 0  # equal by chance of the hash only
        out[differ] = self.flat[x + n] < self.flat[y + n]
        return out

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes ``at`` within sorted groups, by a stable merge sort of all groups at once."""
        self.whole = np.zeros(len(self.flat) + 1, np.uint64)
        self.whole[at] = self.spans.hash(at, at + LENGTH)
        order = place = np.arange(len(at))
        begin = np.searchsorted(group, group, "left")
        end = np.searchsorted(group, group, "right")
        width = 1
        while True:
            run = begin + (place - begin) // (2 * width) * 2 * width
            middle, stop = np.minimum(run + width, end), np.minimum(run + 2 * width, end)
            moving = np.flatnonzero(middle < stop)
            if not len(moving):
                return order
            left = place[moving] < middle[moving]  # each suffix counts those of the other run that go before it
            low = np.where(left, middle[moving], run[moving])
            other, high = low.copy(), np.where(left, stop[moving], middle[moving])
            open_ = np.arange(len(moving))
            while len(open_):
                half = (low[open_] + high[open_]) // 2
                mine = at[order[moving[open_]]]
                earlier = self.before(at[order[half]], mine, ~left[open_])
                low[open_] = np.where(earlier, half + 1, low[open_])
                high[open_] = np.where(earlier, high[open_], half)
                open_ = open_[low[open_] < high[open_]]
            own = place[moving] - np.where(left, run[moving], middle[moving])
            merged = order.copy()
            merged[run[moving] + own + low - other] = order[moving]
            order, width = merged, 2 * width

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes are equal, byte by byte."""
        out = np.ones(len(a), bool)
        for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
            out &= (self.words[a + k] == self.words[b + k]).all(1)
        return out


def new_strings(key: np.ndarray, doc: np.ndarray, start: np.ndarray, lead: np.ndarray, text: list[bytes]) -> tuple[np.ndarray, ...]:
    """Of stretches around some cores, the strings that none of the others has earlier: stretch, first string, number."""
    size = np.array([len(t) for t in text])
    n = size - LENGTH + 1
    owner = np.repeat(np.arange(len(text)), n)
    inside = expand(np.zeros(len(text), np.int64), n)
    at = np.repeat(np.cumsum(size) - size, n) + inside
    order = np.lexsort((start[owner] + inside, doc[owner], lead[owner] - inside, key[owner]))  # equal strings have their cores at equal places
    fresh = np.zeros(len(at), bool)
    if len(at):
        new_group = np.append(True, (np.diff(key[owner][order]) != 0) | (np.diff((lead[owner] - inside)[order]) != 0))
        suffixes = Suffixes(np.frombuffer(b"".join(text), np.uint8))
        group = np.cumsum(new_group)
        order = order[suffixes.sort(at[order], group)]
        same = np.append(False, ~new_group[1:])
        same[same] = suffixes.equal(at[order][np.flatnonzero(same)], at[order][np.flatnonzero(same) - 1])
        fresh[order] = ~same  # the sort is stable, so the first of equal strings is the earliest
    begin = np.flatnonzero(fresh & np.append(True, ~fresh[:-1] | (np.diff(owner) != 0)))
    stop = np.flatnonzero(fresh & np.append(~fresh[1:] | (np.diff(owner) != 0), True)) + 1
    return owner[begin], inside[begin], stop - begin


def sort_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """New strings (``doc, start, n``) of stretches that come sorted by their key."""

    def solved(table: pa.Table) -> pa.RecordBatch:
        key, doc, start, lead = (table.column(c).to_numpy() for c in ("key", "doc", "start", "lead"))
        which, first, n = new_strings(key, doc, start.astype(np.int64), lead.astype(np.int64), table.column("part").to_pylist())
        return pa.RecordBatch.from_arrays([pa.array(doc[which]), pa.array((start[which] + first).astype(np.int32)), pa.array(n.astype(np.int32))], names=["doc", "start", "n"])

    held = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        held = part if held is None else pa.concat_tables([held, part])
        if held.num_rows >= BLOCK:
            key = held.column("key").to_numpy()
            whole = int(np.searchsorted(key, key[-1], "left"))  # the last core may go on in the next batch
            if whole:
                yield solved(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and held.num_rows:
        yield solved(held)


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches of each text."""
    for batch in few_rows(batches):
        for doc, text, listed in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "listed"))):
            data = text.encode()
            rows = [(s["key"], doc, s["start"], s["lead"], s["crowded"], data[s["start"]: s["start"] + s["n"] + LENGTH - 1]) for s in listed]
            rows = [r for r in rows if len(r[5]) >= LENGTH]  # texts that share an id can be of different length
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _CUT_TYPES)], names=["key", "doc", "start", "lead", "crowded", "part"])


_CUT_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()]


def split_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single string of the stretches, by two hashes."""
    for batch in few_rows(batches):
        text = batch.column("part").to_pylist()
        size = np.array([len(t) for t in text], np.int64)
        n = size - LENGTH + 1
        inside = expand(np.zeros(len(text), np.int64), n)
        at = np.repeat(np.cumsum(size) - size, n) + inside
        spans = Spans(np.frombuffer(b"".join(text), np.uint8))
        halves = [spans.hash(at, at + LENGTH), mix(spans.hash(at, at + LENGTH // 2)) ^ spans.hash(at + LENGTH // 3, at + LENGTH)]
        doc, start = (np.repeat(batch.column(c).to_numpy(), n) for c in ("doc", "start"))
        yield pa.RecordBatch.from_arrays([*(pa.array(h.view(np.int64)) for h in halves), pa.array(doc), pa.array((start + inside).astype(np.int32))], names=["h", "g", "doc", "start"])


def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stays of each text when only the listed strings are new."""
    for batch in few_rows(batches):
        out = []
        listed = batch.column("listed")
        upto = np.concatenate([[0], np.cumsum(listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        starts, counts = (listed.flatten().field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
        for doc_id, text, lo, hi in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), upto.tolist(), upto[1:].tolist()):
            data = text.encode()
            removed, spans = 0, 0
            change = np.zeros(max(0, len(data) - LENGTH + 1) + 1, np.int64)
            if len(change) > 1:
                start, n = starts[lo:hi], counts[lo:hi]
                np.add.at(change, np.minimum(start, len(change) - 1), 1)
                np.add.at(change, np.minimum(start + n, len(change) - 1), -1)
                repeat = np.flatnonzero(np.cumsum(change[:-1]) == 0)
                if len(repeat):
                    gap = np.diff(repeat) > LENGTH
                    first, last = repeat[np.append(True, gap)], repeat[np.append(gap, True)] + LENGTH
                    kept = [data[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(data)])]
                    removed, spans, data = int((last - first).sum()), len(first), b"".join(kept)
            out.append((doc_id, len(data) + removed, removed, spans, sha256(data).hexdigest(), data))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _KEPT_TYPES)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


_KEPT_TYPES = [pa.int64()] * 4 + [pa.string(), pa.binary()]


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every whole text without the bytes of passages that stood earlier, one row for each row of ``docs``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and
    ``kept``, the remaining bytes. A cut can fall inside a character, so they need not be valid UTF-8.

    Null texts count as empty. Rows that share an id are one document: a string that is new in one of them
    stays in all at that place. Rows without an id take a place among the others by a hash of their text.
    Other columns are ignored.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc")
    texts = docs.select(doc, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    sent = texts.select("doc", "text").mapInArrow(send_stretches, _STRETCHES).repartition("key")
    firsts = sent.groupBy("key", "digest").agg(F.min(F.struct("doc", "start")).alias("at"), F.first("shape").alias("shape"))
    kinds = F.count("*").over(Window.partitionBy("key"))
    firsts = firsts.select("key", "at.doc", "at.start", F.shiftright("shape", 8).alias("n"), (F.col("shape") % 256).alias("lead"), kinds.alias("kinds"))

    placed = texts.repartition("doc")  # both joins with texts read this one shuffle
    unsettled = firsts.where("kinds > 1").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "n", "lead", (F.col("kinds") > crowd).alias("crowded"))).alias("listed"))
    cut = placed.join(unsettled, "doc").mapInArrow(cut_stretches, "key long, doc long, start int, lead int, crowded boolean, part binary")
    few = cut.where("not crowded").repartition("key").sortWithinPartitions("key").mapInArrow(sort_stretches, "doc long, start int, n int")
    many = cut.where("crowded").mapInArrow(split_strings, "h long, g long, doc long, start int").groupBy("h", "g").agg(F.min(F.struct("doc", "start")).alias("at"))

    new = firsts.where("kinds = 1").select("doc", "start", "n").union(few).union(many.select("at.doc", "at.start", F.lit(1)))
    listed = new.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("listed"))
    return placed.join(listed, "doc", "left").mapInArrow(
        remove_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
