"""Removal of repeated passages against a dictionary of all strings. All texts are made up."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabspark.llm import repeated_passages
from tabspark.llm.repeated_passages import LENGTH, Suffixes, remove_repeated_passages
from tests.llm.rows import documents, odd_texts, sentence


def expected(rows):
    """By row: bytes, removed bytes, removed runs, digest of the rest."""
    seen, out = {}, {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - LENGTH + 1):
            if seen.setdefault(data[i: i + LENGTH], (doc, i)) != (doc, i):
                gone[i: i + LENGTH] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), int(gone.sum()), runs, sha256(kept).hexdigest())
    return out


def passages(rng):
    shared = [sentence(rng, n, 10**6) for n in (14, 16, 25, 60, 200)] + ["ab" * 70, "-" * 130, "é" * 90]
    texts = [" ".join(rng.choice([*shared, sentence(rng, 8, 10**6), sentence(rng, 3, 9)]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    long = sentence(rng, 3000)
    near = [long[:k] + "!" + long[k:] for k in (0, 50, 99, 100, 5000, len(long))]
    return texts + near + [shared[2][k:] for k in range(8)] + [t or "" for t in odd_texts()]


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_agrees_with_brute_force(spark, crowd):
    rows = list(enumerate(passages(random.Random(crowd))))
    random.Random(1).shuffle(rows)
    docs = documents(spark, rows).withColumn("start", F.lit("clash")).repartition(5)
    got = remove_repeated_passages(docs, crowd=crowd).collect()
    assert {r.doc_id: tuple(r[1:5]) for r in got} == expected(rows) and len(got) == len(rows)
    assert all(sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_stretches_of_one_core_stay_together(monkeypatch):
    rng = random.Random(8)
    core = sentence(rng, 16, 10**6)[:LENGTH]
    rows = [(key, doc, 0, 5, (rng.choice("ab") * 5 + core + rng.choice("ab") * 5).encode()) for key in range(6) for doc in range(7)]
    schema = pa.schema([("key", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("lead", pa.int32()), ("part", pa.binary())])
    found = []
    for block in (1000, 5):
        monkeypatch.setattr(repeated_passages, "BLOCK", block)
        batches = pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema).to_batches(max_chunksize=3)
        found.append(Counter(tuple(r.values()) for b in repeated_passages.sort_stretches(iter(batches)) for r in b.to_pylist()))
    assert found[0] == found[1] and sum(found[0].values())


def test_rows_without_id_and_repeated_rows(spark):
    text = sentence(random.Random(3), 50, 10**6)
    rows = [(1, text), (1, text), (2, text), (None, text), (None, text), (None, None), (3, None), (4, "short")]
    got = Counter((r.doc_id, r.n_removed > 0) for r in remove_repeated_passages(documents(spark, rows)).collect())
    lone = [k for k in got if k[0] is None]
    assert got[1, False] + got[1, True] == 2 and got[3, False] == got[4, False] == 1 and sum(got[k] for k in lone) == 3
    removed = sum(n for (_, gone), n in got.items() if gone)
    assert removed in (3, 4)  # one id keeps the text; rows of one id share their fate


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_suffixes_sort_as_their_strings():
    rng = random.Random(5)
    data = bytes(rng.choice(b"ab") for _ in range(60)) * 5 + bytes(rng.choice(b"ab") for _ in range(200))
    at = np.arange(len(data) - LENGTH)
    group = np.sort(np.array([rng.randrange(3) for _ in at]))
    order = Suffixes(np.frombuffer(data, np.uint8)).sort(at, group)
    assert order.tolist() == sorted(at.tolist(), key=lambda i: (group[i], data[i: i + LENGTH]))
