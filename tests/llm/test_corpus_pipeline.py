"""Stages of the corpus pipeline on tables with odd rows. All texts are made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tabspark.llm import source_mix
from tests.llm.rows import SCHEMA, documents, sentence


def test_unlabelled_documents_stay(spark):
    texts = ["plain words", None, "", "12 34 !", "Ünï", "日本語"]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()) == [0, 4, 5]


@pytest.mark.parametrize("stage", [corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies])
def test_one_row_of_each_text_whatever_the_ids(spark, stage):
    rng = random.Random(6)
    texts = [sentence(rng, 60, 10**6) for _ in range(6)]
    rows = [(5, texts[0]), (5, texts[0]), (3, texts[0]), (7, texts[1]), (7, texts[2]), (8, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (None, texts[0])]
    got = stage(spark, documents(spark, rows).repartition(3), "")
    assert got.columns == documents(spark, rows).columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(3, texts[0]), (7, texts[1]), (7, texts[2]), (None, texts[3]), (None, texts[4])])


def test_repeated_rows_are_mixed_by_their_own_copies(spark):
    docs = documents(spark, [(i % 20, sentence(random.Random(i % 20), 10 + i % 3), "en", f"s{i % 2}", 0) for i in range(90)])
    wanted = Counter()
    for r in source_mix.take_copies(docs).collect():
        wanted[r.doc_id, r.size] += r.copies
    got = Counter((r.doc_id, len(r.text.split())) for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert got == +wanted


@pytest.mark.parametrize("kind", ["ordinary", "empty", "clashing"])
def test_whole_pipeline(spark, tmp_path, kind):
    rng = random.Random(4)
    words = {"en": ["the", "with", "house", "which", "thing"], "de": ["der", "und", "nicht", "haus", "straße"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=400)) + f" {i * 7919}", lang, f"s{i % 2}", 0) for i in range(60) for lang in ["en" if i % 3 else "de"]]
    rows += [(100, rows[0][1], "en", "s0", 0), (101, None, None, None, None), (102, "12 34", None, "s1", 5)]
    docs = spark.createDataFrame(rows if kind != "empty" else [], SCHEMA)
    if kind == "clashing":
        docs = docs.selectExpr("*", "'mine' as score", "1 as language", "2 as row", "3 as copies")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.restored for r in got)
    if kind == "empty":
        assert not got
    else:
        assert {0, 100} & {r.doc_id for r in got} != {0, 100} and not {101, 102} & {r.doc_id for r in got}
        repeated = {r.doc_id for r in got if sum(o.doc_id == r.doc_id and o["sample"] == 0 for o in got) > 1}
        assert repeated
        for doc in repeated:  # every copy has samples of its own
            firsts = [tuple(r.pieces) for r in got if r.doc_id == doc and r["sample"] == 0]
            assert len(set(firsts)) == len(firsts)


def test_extra_columns_stay(spark):
    rng = random.Random(5)
    docs = documents(spark, [(i, sentence(rng, 20)) for i in range(30)]).selectExpr("*", "doc_id * 2 as score", "'x' as lang_pred", "'y' as language")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and all((r.score, r.lang_pred, r.language) == (r.doc_id * 2, "x", "y") for r in got.collect())
