"""Near-duplicate documents by sketches of their word shingles, confirmed on the full sets.

Documents with equal shingle sets form a class and go on as one. The sketch of each class is cut
into bands; classes that agree in a band are candidates, and the smallest of a band leads it. Each class is
first compared with the leader that it shares most bands with, which joins nearly all copies in one
pass whose cost grows with their number only. What shares a band and is still apart is then compared
in full, in blocks of bounded size, but for pairs within the largest part of a group, joined already.
Where a group fills several blocks, as pages with one template do, short codes of the texts are compared
first, and only texts with a partner that may be alike enough are fetched.
With the bands below, two documents of similarity 0.75 are missed with a probability of about 3 in a
million, more similar ones more rarely still.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.llm.similarity_sketch import shingle_sets, sketch
from tabspark.llm.text_arrays import mix
from tabspark.operators.components import connected_components
from tabspark.session import work_dir

#: Documents are linked when 100 * intersection >= LIKE_PERCENT * union.
LIKE_PERCENT = 75
BANDS, BAND_SIZE = 64, 6
#: Documents of one block; at most two blocks are compared in one place.
BLOCK = 512
#: Values that ids are hashed to when texts are picked for comparison; bounds what is broadcast.
SLOTS = 1 << 20
#: Bytes of a text's code, one for each coordinate of a sketch. Texts of similarity 0.75 agree in 768 of them on average,
#: and with a probability of less than one in a million in fewer than ``LEAST_ALIKE``, five standard deviations below.
CODE_BYTES, LEAST_ALIKE = 1024, 699

_SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, key and band keys of the shingle set of each text."""
    number = mix(np.arange(BANDS, dtype=np.uint64))
    for batch in batches:
        sets = shingle_sets(batch.column(1).to_pylist())
        keys = np.zeros((len(sets), BANDS), np.uint64)
        for i, s in enumerate(sets):
            if len(s):
                rows = sketch(s, BANDS * BAND_SIZE).reshape(BANDS, BAND_SIZE)
                key = number
                for k in range(BAND_SIZE):
                    key = mix(key ^ rows[:, k])
                keys[i] = key
        sizes = [len(s) for s in sets]
        filled = np.array([n > 0 for n in sizes], bool)
        ends = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()),
            pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.ListArray.from_arrays(ends, keys[filled].view(np.int64).ravel()),
        ], names=["doc_id", "n_shingles", "set_key", "bands"])


def linked_groups(sets: list[np.ndarray], blocks: list[int], columns: int = 4096) -> np.ndarray:
    """For each set the first one that it is joined to through links; itself if there is none.

    If two blocks meet here, only pairs across them are compared.
    """
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[which] > 1
    owner, which = owner[shared], np.cumsum(times > 1)[which[shared]] - 1
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    both = np.zeros((m, m), np.float32)
    for start in range(0, int(which[-1]) + 1 if len(which) else 0, columns):
        lo, hi = np.searchsorted(which, [start, start + columns])
        held = np.zeros((m, min(columns, int(which[-1]) + 1 - start)), np.float32)
        held[owner[lo:hi], which[lo:hi] - start] = 1
        both += held @ held.T
    size = np.array([len(s) for s in sets])
    linked = 100 * both >= LIKE_PERCENT * (size[:, None] + size[None, :] - both)
    block = np.array(blocks)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    first = np.full(m, -1)
    for i in range(m):
        if first[i] < 0:
            reached = np.zeros(m, bool)
            reached[i] = True
            front = reached
            while front.any():
                front = linked[front].any(0) & ~reached
                reached = reached | front
            first[reached] = i
    return first


def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; rows come sorted by group and cell."""

    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for _, members in groupby(rows(), key=lambda r: r[:3]):
        _, _, _, blocks, ids, texts = zip(*members)
        first = linked_groups(shingle_sets(list(texts)), list(blocks))
        tied = np.flatnonzero(first != np.arange(len(ids)))
        if len(tied):
            nodes = np.array(ids)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[first[tied]])], names=["a", "b"])


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The code of each text: a byte for each coordinate of its sketch. All texts have words."""
    for batch in batches:
        codes = [mix(sketch(s, CODE_BYTES)).astype(np.uint8).tobytes() for s in shingle_sets(batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], names=["node", "code"])


def may_be_linked(codes: np.ndarray, blocks: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which texts of a cell have a partner with another label and a code alike enough."""
    found = np.zeros(len(codes), bool)
    across = blocks.min() != blocks.max()
    others = np.flatnonzero(blocks == blocks.max())
    for i in np.flatnonzero(blocks == blocks.min()):
        if not across:
            others = np.arange(i + 1, len(codes))
        near = (np.count_nonzero(codes[others] == codes[i], axis=1) >= LEAST_ALIKE) & (labels[others] != labels[i])
        found[i] |= near.any()
        found[others[near]] = True
    return found


def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that may have a link there; rows come sorted by group and cell."""

    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for cell, members in groupby(rows(), key=lambda r: r[:3]):
        _, _, _, blocks, nodes, labels, codes = map(np.array, zip(*((*m[:6], np.frombuffer(m[6], np.uint8)) for m in members)))
        kept = np.flatnonzero(may_be_linked(codes, blocks, labels))
        if len(kept):
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * len(kept), t) for x, t in zip(cell, (pa.int64(), pa.int32(), pa.int32()))]
                + [pa.array(blocks[kept].astype(np.int32)), pa.array(nodes[kept])], names=["part", "low", "high", "block", "node"])


def texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``nodes`` with the ``text`` of each ``node``.

    Only texts whose id may be among the nodes are shuffled: there are ``SLOTS`` values at most to compare with.
    """
    slots = nodes.select(F.pmod(F.xxhash64("node"), F.lit(SLOTS)).alias("slot")).distinct()
    texts = texts.join(F.broadcast(slots), F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) == F.col("slot"), "left_semi")
    return nodes.join(texts, nodes["node"] == texts["doc_id"]).select(*nodes.columns, "text")


def links_in_cells(cells: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between the nodes that meet in a cell, confirmed on their whole texts.

    ``cells`` holds ``part, low, high, block, node``: a cell is one ``part, low, high``, in which two
    different blocks are compared with each other, a single one with itself.
    """
    filled = texts_of(cells.select("part", "low", "high", "block", "node"), texts)
    filled = filled.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
    return filled.mapInArrow(confirm, "a long, b long")


def likely_cells(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """The rows of ``cells`` whose node may have a link to a node with another label there, by their codes."""
    filled = cells.join(codes, "node").select("part", "low", "high", "block", "node", "label", "code")
    filled = filled.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
    return filled.mapInArrow(sift, "part long, low int, high int, block int, node long")


def cells_of_leaders(nearest: DataFrame) -> DataFrame:
    """Cells in which each node of ``nearest`` (``node, lead, blocks``) meets its leader and some of its other followers."""
    followers = nearest.select("lead", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), "node")
    leaders = nearest.select("lead", "blocks").distinct().select(
        "lead", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("lead").alias("node"))
    return followers.union(leaders).select(F.col("lead").alias("part"), F.col("block").alias("low"), F.col("block").alias("high"), F.lit(0).alias("block"), "node")


def cells_of_groups(members: DataFrame, block: int) -> DataFrame:
    """Cells in which all nodes of a group meet, but for those that share the group's most frequent label.

    ``members`` holds ``part, node, label``. Blocks of nodes with other labels come first in number.
    Groups that fit into one block are marked ``small``.
    """
    labels = members.groupBy("part", "label").agg(F.count("*").alias("n"))
    groups = labels.groupBy("part").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("settled"), F.sum("n").alias("n"))
    small = F.col("n") <= block
    groups = groups.select(
        "part", "main", small.alias("small"),
        F.when(small, 1).otherwise(F.ceil((F.col("n") - F.col("settled")) / block)).cast("int").alias("open"),
        F.when(small, 0).otherwise(F.ceil(F.col("settled") / block)).cast("int").alias("closed"))
    done = (F.col("label") == F.col("main")) & ~F.col("small")
    spread = F.xxhash64("node")
    placed = members.join(groups, "part").withColumn("done", done).withColumn(
        "block", F.when(F.col("done"), F.col("open") + F.pmod(spread, F.greatest("closed", F.lit(1)))).otherwise(F.pmod(spread, F.col("open"))).cast("int"))
    last = F.when(F.col("done"), F.col("open")).otherwise(F.col("open") + F.col("closed")) - 1
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return placed.select("part", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "label", "small")


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    A document's component is the smallest ``doc_id`` that it reaches through links; that one is
    kept. Null texts and texts without words are linked with nothing. Rows without an id are
    joined only to documents with an equal set. Rows that share an id count as one document.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = written(texts.mapInArrow(sign, _SIGNED), "signed")
    classes = written(signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "classes")

    bands = classes.where("first_id is not null").select(F.col("first_id").alias("node"), F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").select("band", "head")
    shared = written(bands.join(heads, "band").select("band", "node", "head"), "shared")

    votes = shared.where("node != head").groupBy("node", "head").agg(F.count("*").alias("votes"))
    nearest = votes.groupBy("node").agg(F.max_by("head", F.struct("votes", -F.col("head"))).alias("lead"))
    blocks = nearest.groupBy("lead").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    nearest = written(nearest.join(blocks, "lead").select("node", "lead", "blocks"), "nearest")
    joined = connected_components(links_in_cells(cells_of_leaders(nearest), texts))

    known = shared.join(joined, "node", "left").withColumn("label", F.coalesce("component", "node")).join(nearest, "node", "left")
    met = (F.col("node") == F.col("head")) | ((F.col("lead") == F.col("head")) & (F.col("blocks") == 1))
    apart = known.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.every(met).alias("met")).where("low != high and not met")
    rest = known.join(apart, "band", "left_semi").where("node != head").select("node", "head")
    groups = connected_components(rest).join(joined.withColumnRenamed("component", "label"), "node", "left")
    members = groups.select(F.col("component").alias("part"), "node", F.coalesce("label", "node").alias("label"))
    cells = written(cells_of_groups(members, block), "cells")
    large = cells.where("not small")
    codes = written(texts_of(large.select("node").distinct(), texts).select("node", "text").mapInArrow(encode, "node long, code binary"), "codes")
    cells = written(cells.where("small").select("part", "low", "high", "block", "node").union(likely_cells(large, codes)), "likely-cells")
    joined = connected_components(joined.union(links_in_cells(cells, texts)))

    firsts = classes.select("set_key", "first_id").join(joined, F.col("first_id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
