"""Periodic runs against a search that tries every period at every place. All texts are made up."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tabspark.llm.periodic_runs import COVER, COVER_PERIOD, CommonExtensions, find_runs, periodic_runs
from tests.llm.rows import documents, odd_texts


def brute_runs(words):
    n, runs = len(words), {}
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, length, q) for (s, length), q in runs.items())


def repetitive(rng, n, letters):
    row = [rng.randrange(letters) for _ in range(n)]
    for _ in range(rng.randrange(4)):
        a, p = rng.randrange(n), rng.randrange(1, 2 + n // 4)
        for i in range(a + p, min(n, a + p * rng.randrange(2, 9))):
            row[i] = row[i - p]
    return np.array(row)


def test_every_distance_lies_between_samples():
    assert {(a - b) % COVER_PERIOD for a in COVER for b in COVER} == set(range(COVER_PERIOD))


def test_common_extensions():
    rng = random.Random(2)
    for n in (1, 2, 40, 500):
        row = np.append(repetitive(rng, n, 2), 9)
        i, j = np.array([(i, j) for i in range(n + 1) for j in range(n + 1) if i != j][:: max(1, n // 20)]).T
        want = [next(k for k in range(n + 2) if a + k > n or b + k > n or row[a + k] != row[b + k]) for a, b in zip(i, j)]
        assert CommonExtensions(row).length(i, j).tolist() == want


def test_runs_of_many_texts():
    rng = random.Random(3)
    texts = [repetitive(rng, rng.randrange(1, 200), rng.choice([1, 2, 3, 50])) for _ in range(150)] + [np.zeros(0, np.int64), np.ones(400, np.int64)]
    found = find_runs(texts)
    for i, text in enumerate(texts):
        assert [tuple(r[1:]) for r in found.tolist() if r[0] == i] == brute_runs(text.tolist())


def test_documents(spark):
    texts = [*odd_texts(), " ".join("ab cd e".split() * 9 + ["end"]), "x " * 40, "x " * 40]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "a b " * 30), (3, "one"), (3, "one")]
    got = periodic_runs(documents(spark, rows).withColumn("start", F.lit("clash"))).collect()
    assert sorted((r.doc_id or -1, r.n_runs) for r in got) == sorted((i or -1, len(brute_runs((t or "").encode().split()))) for i, t in rows)
    one = next(r for r in got if r.doc_id == len(texts) - 3)
    assert (one.start, one.length, one.period, one.exponent_milli, one.collapsed) == (0, 27, 3, 9000, "ab cd e end")
    assert one.runs_sha256 == sha256(b"0,27,3\n").hexdigest()
    null = next(r for r in got if r.doc_id == 0)
    assert null.start is None and null.runs_sha256 == null.collapsed_sha256 == sha256(b"").hexdigest()


def test_empty_table(spark):
    assert periodic_runs(documents(spark, [])).count() == 0
