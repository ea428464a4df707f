"""Sampled segmentations: round trips, distinctness and inclusion probabilities."""

import os
from collections import Counter

import numpy as np
import pytest

from tabspark.llm import sampled_pieces
from tests.llm.rows import SCHEMA, documents, odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trips_and_distinct_samples(spark):
    texts = odd_texts() + ["𝔘x ☃\n\n  a", "a"]
    rows = sampled_pieces.sample_pieces(documents(spark, list(enumerate(texts))).repartition(3), FILE, samples=3).collect()
    assert all(r.restored and r.log_inclusion <= 0 for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    counts = Counter(r.doc_id for r in rows)
    assert counts[0] == counts[1] == 1 and counts[5] == 3 and counts[len(texts) - 1] == 2
    again = sampled_pieces.sample_pieces(documents(spark, list(enumerate(texts))).repartition(1), FILE, samples=3).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in again} == {(r.doc_id, r.sample, tuple(r.pieces)) for r in rows}
    assert sampled_pieces.sample_pieces(spark.createDataFrame([], SCHEMA), FILE).count() == 0


def test_samples_follow_their_probabilities():
    codec, n = sampled_pieces.PieceCodec(*sampled_pieces.read_pieces(FILE)), 20_000
    first, drawn, chance = Counter(), Counter(), {}
    for _, number, ids, log_prob, _ in codec.sample(["then "] * n, np.arange(n), 2):
        key = tuple(ids.tolist())
        chance[key] = np.exp(log_prob)
        drawn[key] += 1
        first[key] += number == 0
    assert sum(chance.values()) == pytest.approx(1, abs=1e-3)
    for key, p in chance.items():  # first by its probability, or second after any other
        among = p + sum(q * p / (1 - q) for other, q in chance.items() if other != key)
        assert first[key] / n == pytest.approx(p, abs=0.015) and drawn[key] / n == pytest.approx(among, abs=0.015)
