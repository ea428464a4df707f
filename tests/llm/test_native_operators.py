"""Exact de-duplication, source mixing and fingerprints against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabspark.llm import digest_index, source_mix, syncmers
from tests.llm.rows import SCHEMA, documents, odd_texts, sentence

STRIP = re.compile("[\x20\x09-\x0d]")


def digest(text):
    return hashlib.sha256(STRIP.sub("", text or "").encode()).hexdigest()


def test_exact_duplicates_match_brute_force(spark):
    rows = [(i, t) for i, t in enumerate(odd_texts() + odd_texts())]
    random.Random(3).shuffle(rows)
    got = {r.doc_id: r for r in digest_index.deduplicate(documents(spark, rows), digest_index.new_index(spark, 4)).collect()}
    groups = defaultdict(list)
    for i, t in rows:
        groups[digest(t)].append((-len(t or ""), i))
    assert len(got) == len(rows)
    for i, t in rows:
        group, r = groups[digest(t)], got[i]
        assert (r.keep_id, r.group_size, r.text_sha256) == (min(group)[1], len(group), digest(t))
        assert r.kept == (i == r.keep_id)


def test_later_batches_yield_to_the_index(spark):
    index = digest_index.new_index(spark, 4)
    assert digest_index.buckets_for(spark.range(10)) == 32 and digest_index.buckets_for(spark.range(200_000_000)) == 128
    digest_index.deduplicate(documents(spark, [(1, "a b"), (2, "c")]), index)
    second = {r.doc_id: r.keep_id for r in digest_index.deduplicate(documents(spark, [(0, "a  b  "), (5, "d"), (6, "d")]), index).collect()}
    assert second == {0: 1, 5: 5, 6: 5}
    assert spark.table(index).count() == 3


@pytest.mark.parametrize("job", [
    lambda d: digest_index.deduplicate(d, digest_index.new_index(d.sparkSession, 4)),
    source_mix.take_copies, syncmers.fingerprint_documents])
def test_empty_table_and_clashing_columns(spark, job):
    empty = spark.createDataFrame([], SCHEMA)
    assert job(empty).count() == 0
    clash = documents(spark, [(1, "a b c"), (2, None), (None, "a b c"), (1, "a b c")])
    for name in ("digest", "size", "copies", "own", "next", "block", "kept", "band"):
        clash = clash.withColumn(name, F.lit("x"))
    assert job(clash).count() == 4


def test_mix_reaches_targets(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.randrange(0, 80)), "en", rng.choice(["a", "a", "a", "b", "c", "d", None]), 0) for i in range(1500)]
    got = source_mix.take_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = dict(zip(names, [5, 2, 1, 5, 2]))
    left, open_, want = 1.5 * sum(sizes.values()), set(names), {}
    while open_:  # fill up the sources whose share is too large, then share again
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            want |= {s: level * weights[s] for s in open_}
            break
        want |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    for s in names:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 160


def test_mix_does_not_depend_on_partitions(spark):
    docs = documents(spark, [(i, t) for i, t in enumerate(odd_texts())])
    first = {(r.doc_id, r.copies) for r in source_mix.take_copies(docs.repartition(1)).collect()}
    assert first == {(r.doc_id, r.copies) for r in source_mix.take_copies(docs.repartition(7)).collect()}


def test_next_document_and_edited_text(spark, monkeypatch):
    monkeypatch.setattr(syncmers, "BLOCK_ROWS", 7)
    texts = odd_texts()
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in syncmers.fingerprint_documents(documents(spark, rows).repartition(5)).collect()}
    assert len(got) == len(rows)
    for k, (i, t) in enumerate(rows):
        t, following = t or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(t) // 2
        edited = t[:len(t) - half] + following[:half]
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprints_follow_the_overlap(spark):
    rng = random.Random(8)
    base = sentence(rng, 2000, 10**6)
    rows = [(1, base), (2, base), (3, "new words first " + base), (4, sentence(rng, 2000, 10**6))]
    prints = {r.doc_id: r.p for r in documents(spark, rows).select("doc_id", syncmers.fingerprint(F.col("text")).alias("p")).collect()}
    assert prints[1] == prints[2]
    hashes = {i: {a.hash for a in p} for i, p in prints.items()}
    assert len(hashes[1] & hashes[3]) > 55 / 64 * len(hashes[1]) and not hashes[1] & hashes[4]


def test_short_passages_of_long_texts_are_found_in_place(spark):
    rng = random.Random(9)
    words, passage = sentence(rng, 20_000, 10**6).split(), sentence(rng, 50, 10**6)
    rows = [(1, " ".join([*words[:9000], passage, *words[9000:]])), (2, passage), (3, " ".join(words))]
    prints = {r.doc_id: {a.hash: a.word for a in r.p} for r in documents(spark, rows).select("doc_id", syncmers.fingerprint(F.col("text")).alias("p")).collect()}
    assert len(prints[2]) > 15 and {prints[1][h] - at for h, at in prints[2].items()} == {9000}
    assert not prints[3].keys() & prints[2].keys()
    assert documents(spark, rows[:1]).select(syncmers.likeness(syncmers.fingerprint(F.col("text")), syncmers.fingerprint(F.lit(rows[2][1])))).first()[0] < 1


@pytest.mark.parametrize("letters", [range(0x4E00, 0x5E00), range(0xE01, 0xE2F), range(97, 123)])
def test_shifted_passages_without_spaces_keep_their_anchors(spark, letters):
    rng = random.Random(10)
    text = "".join(chr(rng.choice(letters)) for _ in range(600))
    rows = [(1, text), (2, chr(letters[0]) + text), (3, text[100:500])]
    prints = {r.doc_id: {a.hash for a in r.p} for r in documents(spark, rows).select("doc_id", syncmers.fingerprint(F.col("text")).alias("p")).collect()}
    assert len(prints[1]) > 200 and prints[1] <= prints[2] and prints[3] <= prints[1]


def test_anchors_are_the_closed_syncmers(spark):
    text = sentence(random.Random(2), 120)
    words = text.split()
    pairs = [(a, b) for a, b in zip(words, words[1:])]
    hashed = {(r.a, r.b): r.h for r in spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.xxhash64("a", "b").alias("h")).collect()}
    h = [hashed[p] for p in pairs]
    want = sum(min(h[i:i + 3]) in (h[i], h[i + 2]) for i in range(len(h) - 2))
    got = spark.createDataFrame([(text,)], "text string").select(F.size(syncmers.syncmer_anchors(F.col("text")))).first()[0]
    assert got == want
