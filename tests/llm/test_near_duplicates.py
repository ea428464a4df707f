"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tabspark.llm import near_duplicates
from tabspark.llm.similarity_sketch import sketch
from tabspark.operators.components import connected_components
from tests.llm.rows import SCHEMA, documents, odd_texts, sentence

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} - {()}
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                a_, b_ = sorted((find(a), find(b)))
                root[b_] = a_
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def planted(seed=4):
    rng = random.Random(seed)
    texts = odd_texts() + ["One", "ONE", "a B c d"]
    for _ in range(8):
        base = sentence(rng, 200, 10**5)
        texts += [edited(rng, base, rng.randrange(1, 12)) for _ in range(8)]
    base = sentence(rng, 120, 10**5)
    texts += [edited(rng, base, 3) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [512, 9])
def test_groups_match_all_pairs(spark, block):
    rows = planted()
    got = near_duplicates.near_duplicates(documents(spark, rows).repartition(4), block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_pages_with_one_template_are_not_fetched_again(spark):
    rng = random.Random(8)
    template = sentence(rng, 150, 10**5)
    pages = [template + " " + sentence(rng, 100, 10**5) for _ in range(90)]  # similarity about 0.4
    pages += [edited(rng, pages[3], 2), edited(rng, pages[50], 2)]
    texts = documents(spark, list(enumerate(pages))).select("doc_id", "text")
    members = spark.createDataFrame([(0, i, i) for i in range(len(pages))], "part long, node long, label long")
    cells = near_duplicates.cells_of_groups(members, 10)
    codes = near_duplicates.texts_of(members.select("node"), texts).mapInArrow(near_duplicates.encode, "node long, code binary")
    likely = near_duplicates.likely_cells(cells, codes)
    assert cells.count() > 900 and {r.node for r in likely.collect()} == {3, 90, 50, 91} and likely.count() == 4
    assert {tuple(sorted(r)) for r in near_duplicates.links_in_cells(likely, texts).collect()} == {(3, 90), (50, 91)}


def test_odd_tables(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = documents(spark, [(None, "a b"), (None, None), (3, "a b"), (3, "a b"), (2, None)]).selectExpr("*", "1 as component", "2 as node", "3 as bands")
    got = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates.near_duplicates(rows).collect() if r.doc_id)
    assert got == [(2, 2, True), (3, 3, True), (3, 3, True)]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 140)]
    found = dict(connected_components(spark.createDataFrame(chain + star + [(7, 7), (5, None)], "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("n", [1, 3, 40, 900])
def test_sketches_estimate_similarity(n):
    rng = np.random.default_rng(n)
    size, errors = 384, []
    for _ in range(20):
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[: max(1, len(a) * 3 // 4)], rng.integers(0, 2**63, n // 4).astype(np.uint64)]))
        alike = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        errors.append((sketch(a, size) == sketch(b, size)).mean() - alike)
    assert abs(np.mean(errors)) < 0.02 and np.max(np.abs(errors)) < 0.12
