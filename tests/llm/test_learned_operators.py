"""Language, quality, likelihood and personal data: held-out accuracy, exact counts, odd rows. All texts are made up."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabspark.llm import language_id, language_model, personal_data, quality
from tabspark.llm.gru import Gru
from tests.llm.rows import SCHEMA, documents, odd_texts

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ro"], "bb": ["sch", "ung", "eit", "ver", "ach"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lang = rng.choice(["aa", "bb"])
        rows.append((i, prose(rng, lang, rng.randrange(8, 80)), lang if i % 9 else None, "s", 0))
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(odd_texts())] + [(None, "kalo mita", "aa", "s", 1), (2000, "12 34 !", "aa", "s", 1)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_languages_of_held_out_documents(docs):
    got = language_id.identify_languages(docs).join(docs.where("doc_id < 300").selectExpr("doc_id", "lang"), "doc_id", "left").collect()
    assert len(got) == docs.count() - 1 + 1
    held = [r for r in got if r.held_out and r.lang]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got if r.doc_id is not None)
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.95
    by_id = {r.doc_id: r for r in got}
    assert {by_id[i].lang_pred for i in (1000, 1001, 1002, 2000)} == {"und"} and all(0 <= r.score <= 1 for r in got)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, "aa", rng.randrange(10, 60)) if i % 4 else " ".join(w + "%%" for w in prose(rng, "aa", 30).split())) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(500)] + [(None, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    got = quality.score_quality(documents(spark, rows + [(900, None), (901, "")]), labels).collect()
    assert len(got) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert np.mean([r.predicted == (r.doc_id % 4 > 0) for r in got if r.doc_id < 600 and (r.held_out or r.doc_id >= 500)]) > 0.95


def test_likelihoods_match_word_counts(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]

    def tokens(text):
        return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), None]

    learned = Counter(w for i, t in rows if i is not None and zlib.crc32(str(i).encode()) % 5 != 1 for w in tokens(t))
    total, distinct = sum(learned.values()), len(learned)
    got = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    for i, text in rows:
        words, r = tokens(text), got[i]
        base = sum(math.log10((learned[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in learned for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in got.values() if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_rare_words_meet_their_counts_by_a_join(docs, monkeypatch):
    whole = {r.doc_id: (r.n_known, r.base_score) for r in language_model.score_documents(docs).collect()}
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    for r in language_model.score_documents(docs).collect():
        assert (r.n_known, r.base_score) == (whole[r.doc_id][0], pytest.approx(whole[r.doc_id][1]))


def test_personal_data(spark):
    texts = odd_texts() + ["mail a.b@c-d.org, now", "@b.cc@d.ee", "1.2.3.4 and 256.1.1.1", "4111 1111 1111 1111 or 4111111111111112", "é +1 (244) 555-4688 x", "call (244) 555-4688 now", "chapter 12 has 30 pages"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, list(enumerate(texts)))).collect()}
    n = len(odd_texts())
    assert [got[n + k].spans for k in range(7)] == [
        "email:5:16", "email:1:10", "ip:0:7", "card:0:19", "phone:2:19", "phone:5:19", ""]
    assert [got[n + 5].n_phone, got[n + 5].n_added, got[n + 4].n_phone] == [0, 1, 1] and got[0].spans == ""


def test_every_labelled_form_is_found_in_texts(spark):
    read = [personal_data.ShapeField.read(line) for line in personal_data.LABELLED.strip().splitlines()]
    read = [(" ".join(words), " ".join(w for w, k in zip(words, labels) if k), max(labels)) for words, labels in read]
    read = [r for r in read if not personal_data.pattern_spans(r[0])]  # what a pattern finds stays as it is
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, [(i, t) for i, (t, _, _) in enumerate(read)])).collect()}
    for i, (text, inside, label) in enumerate(read):
        start = text.find(inside)
        assert got[i] == (f"{personal_data.KINDS[label - 1]}:{start}:{start + len(inside)}" if label else ""), text


def test_spelt_out_addresses_without_digits(spark):
    # addresses made up for the test
    texts = ["please ask ines.falk at harbour dot example for it", "or ben(at)studio.example , he knows", "Ida_Holm[AT]farm.example", "we met at the station, at noon", "the U.S. team was at home"]
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(spark, list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(5)] == ["email:11:43", "email:3:24", "email:0:24", "", ""]


@pytest.mark.parametrize("job", [language_id.identify_languages, language_model.score_documents, personal_data.find_personal_data])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gradients_through_time():
    rng = np.random.default_rng(1)
    layer = Gru(rng, 5, 3)
    layer.table, layer.loop = layer.table.astype(float), layer.loop.astype(float)
    x, weight = rng.integers(0, 5, (6, 4)), rng.standard_normal((6, 3, 4))
    start = np.zeros((3, 4))
    notes = []
    layer.run(x, start, notes)
    slopes = layer.learn(notes, weight.copy())
    for matrix, slope in zip(layer.weights, slopes):
        for at in [(0, 0), (4, 1), (8, 2)]:
            held, values = matrix[at], []
            for step in (1e-2, -1e-2):
                matrix[at] = held + step
                values.append(float((layer.run(x, start) * weight).sum()))
            matrix[at] = held
            assert slope[at] == pytest.approx((values[0] - values[1]) / 2e-2, rel=0.02, abs=2e-3)
