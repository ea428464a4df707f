"""Alignment of the tokens that two tokenizers give the same text, by coalescing byte intervals.

The tokens of both are laid on one axis of bytes and sorted by where they start. A running maximum of
their ends tells where groups break: at a start that nothing before reaches over. Within a group every
pair of overlapping tokens is a link. How many documents of the corpus hold a pair of ids linked then
tells which partner of an id is its usual one.

Counts of the pairs met most often are sent to all tasks, in a table of bounded size; only links that
are not among them are shuffled to meet their counts, so no pair can fill one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.text_arrays import slices
from tabspark.llm.token_counts import byte_characters
from tabspark.session import work_dir

#: Most frequent pairs whose counts every task holds.
FREQUENT = 1 << 17
#: Words whose tokens a worker remembers; beyond it starts afresh.
REMEMBERED = 300_000
#: Words that are encoded in one text.
TOGETHER = 64
#: A space between two other characters: no token of either tokenizer reaches over its start.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a:int,b:int,times:int>>"


def expand(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...``, ``count[i]`` of them, for all ``i`` in a row."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def coalesce(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Groups and overlaps of two sorted rows of intervals.

    Returns the group of each interval of A and of B, and for each interval of A the first one of B
    that it overlaps and how many it does.
    """
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort((np.arange(len(start)) >= len(start_a), start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.ones(len(start), np.int64)
    breaks[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(start), np.int64)
    group[order] = np.cumsum(breaks) - 1
    first = np.searchsorted(end_b, start_a, "right")
    return group[: len(start_a)], group[len(start_a):], first, np.searchsorted(start_b, end_a, "left") - first


class TokenAligner:
    """Encodes texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B) and aligns their tokens."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        of = byte_characters()
        self.bytes_a = {i: bytes(of.get(c, 0) for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.ids = max(*self.bytes_a, len(pieces)) + 1
        self.size_a, self.size_b = np.zeros(self.ids, np.int64), np.zeros(self.ids, np.int64)
        for i, t in self.bytes_a.items():
            self.size_a[i] = len(t)
        self.size_b[: len(pieces)] = [len(t) for t in self.bytes_b]
        self.names = np.array([f"{i}{sign}" for sign in ",|;" for i in range(self.ids)], object)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, words: list[str], together: int) -> None:
        """Encodes words, each after a space, several of them in one text; None for those that are not spelled exactly."""
        texts = [" " + " ".join(words[k: k + together]) for k in range(0, len(words), together)]
        both = zip(self.a.encode_batch(texts, add_special_tokens=False), self.b.encode([t[1:] for t in texts], num_threads=1))
        for k, (text, (a, b)) in enumerate(zip(texts, both)):
            some, data = words[k * together: (k + 1) * together], text.encode()
            if not b"".join([self.bytes_a.get(i, b"") for i in a.ids]) == data == b"".join([self.bytes_b[i] for i in b]):
                if len(some) > 1:
                    self.learn(some, 1)
                else:
                    self.known[some[0]] = None
                continue
            ends = np.cumsum([len(w.encode()) + 1 for w in some])
            cut = []
            for ids, size in ((a.ids, self.size_a), (b, self.size_b)):
                ids = np.array(ids, np.int32)
                upto = [0, *(np.searchsorted(np.cumsum(size[ids]), ends, "right") * 4).tolist()]
                flat = ids.tobytes()
                cut.append([flat[lo:hi] for lo, hi in pairwise(upto)])
            self.known.update(zip(some, zip(*cut)))

    def encode(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids in A and B of each word after a space, as arrays' bytes; None if either does not spell it exactly."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, words
        spaced = [w for w in new if w[0].isspace() or w[-1].isspace()]  # white space there is read together with what follows
        self.learn(spaced, 1)
        self.learn([w for w in new if w not in self.known], TOGETHER)
        return [self.known[w] for w in words]

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """One row for each text: numbers of tokens, groups and links, the groups' digest, and its linked pairs of ids."""
        n = len(texts)
        words = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        owner = np.repeat(np.arange(n), [len(w) for w in words])
        number: dict[str, int] = {}
        which = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(words)), np.int64, len(owner))
        encoded = self.encode(list(number))
        bad = np.bincount(owner, np.array([e is None for e in encoded], bool)[which], n) > 0
        which, owner = which[~bad[owner]], owner[~bad[owner]]

        def laid_out(side: int, size: np.ndarray) -> tuple[np.ndarray, ...]:
            ids = [e[side] if e else b"" for e in encoded]
            count = np.array([len(i) // 4 for i in ids], np.int64)
            flat = np.frombuffer(b"".join(ids), np.int32).astype(np.int64)
            tokens = flat[expand((np.cumsum(count) - count)[which], count[which])]
            end = np.cumsum(size[tokens])
            return tokens, np.repeat(owner, count[which]), end - size[tokens], end

        a, text_a, start_a, end_a = laid_out(0, self.size_a)
        b, text_b, start_b, end_b = laid_out(1, self.size_b)
        group_a, group_b, first, count = coalesce(start_a, end_a, start_b, end_b)
        pairs = (np.repeat(text_a * self.ids + a, count)) * self.ids + b[expand(first, count)]
        linked, times = np.unique(pairs, return_counts=True)
        of_text = np.searchsorted(linked, np.arange(n + 1) * self.ids**2)

        spelling = np.empty(len(a) + len(b), object)  # the groups as text, token by token
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        spelling[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = self.names[a + last_a * self.ids]
        spelling[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = self.names[b + last_b * 2 * self.ids]
        n_a, n_b = np.bincount(text_a, minlength=n), np.bincount(text_b, minlength=n)
        upto = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [sha256("".join(spelling[lo:hi].tolist())[:-1].encode()).hexdigest() if hi > lo else "" for lo, hi in pairwise(upto)]
        links = pa.StructArray.from_arrays(
            [pa.array((linked // self.ids % self.ids).astype(np.int32)), pa.array((linked % self.ids).astype(np.int32)), pa.array(times.astype(np.int32))], names=["a", "b", "times"])
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(text_a[last_a], minlength=n)), pa.array(np.bincount(np.repeat(text_a, count), minlength=n)),
             pa.array(digests, pa.string()), pa.ListArray.from_arrays(of_text.astype(np.int32), links)],
            names=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


@lru_cache(maxsize=1)
def token_aligner(tokenizer_json: str, piece_model: bytes) -> TokenAligner:
    return TokenAligner(tokenizer_json, piece_model)


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str, frequent: int = FREQUENT) -> DataFrame:
    """How the tokens of two tokenizers line up in every whole text, one row for each row of ``docs``.

    A is the byte-level BPE tokenizer in ``tokenizer_file`` and reads a space and the text, B the
    SentencePiece model in ``piece_file``, which adds that space itself. Returns ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (stretches between places where tokens of both end), ``n_links``
    (pairs of overlapping tokens), ``n_best`` (links to a partner that is linked in as many documents as
    any partner of the same A id), ``count_sum`` (documents that hold the pair linked, summed over
    links), and ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that either tokenizer does not spell exactly, have no tokens: zeros
    and an empty digest. Ids can repeat or lack; every row is a document. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        sent = spark.sparkContext.broadcast((definition.read(), model.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = token_aligner(*sent.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                found = aligner.align(texts[lo:hi])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *found.columns], names=["doc_id", *found.schema.names])

    folder = work_dir(spark, "token-alignment")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    aligned = written(rows.mapInArrow(align, _ALIGNED).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.inline("links"))
    counts = written(links.groupBy("a", "b").agg(F.count("*").alias("n")), "counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))  # a row for each id of A's vocabulary at most
    counts = counts.join(F.broadcast(highest), "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    top = F.broadcast(counts.orderBy(F.desc("n"), "a", "b").limit(frequent))

    def summed(met: DataFrame) -> DataFrame:
        return met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum"))

    sums = summed(links.join(top, ["a", "b"])).union(summed(links.join(top, ["a", "b"], "left_anti").join(counts, ["a", "b"])))
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    total = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.drop("links").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *total, "groups_sha256")
