"""From raw documents to training pieces, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on, with their columns as
they came; the last returns sampled SentencePiece segmentations. Results are written and read again
between stages, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import digest_index, labelled, language_id, near_duplicates, sampled_pieces, source_mix
from tabspark.session import work_dir

#: Share of its bytes that a document must have in one language.
LEAST_CERTAIN = 0.4
ROWS_AT_ONCE = 1_000


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``row``, a number for each row, and ``doc``, its columns; ids can repeat or lack, and copies of a row must stay apart.

    Written once, so that every later read sees the same numbers.
    """
    rows, path = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), work_dir(spark, "numbered-documents")
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _by_number(rows: DataFrame) -> DataFrame:
    """The documents with their row's number as ``doc_id``."""
    return rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def _first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """One row of each group of ``groups`` (``row, group``): the first by ``order``, then the one with the smallest id."""
    place = F.struct(*order, F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row").alias("row"))
    first = rows.select("row", place.alias("place")).join(groups, "row").groupBy("group").agg(F.min("place").alias("place"))
    return rows.join(first.select("place.row"), "row", "left_semi").select("doc.*")


def _few_at_once(spark: SparkSession) -> None:
    """Whole documents are long, so fewer rows than usual are handed to a Python worker at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def in_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents in no determinable language.

    These are null texts, texts without a letter, and texts in which the network finds less than
    ``LEAST_CERTAIN`` of any language. Tables without any ``lang`` to learn from lose only the first two.
    """
    _few_at_once(spark)
    tagger = language_id.train(docs.where(~labelled.in_fold(0)))
    if tagger is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    taken = {c.lower() for c in docs.columns}
    language, certainty = (next(n for n in (name + "_" * k for k in range(len(taken) + 1)) if n not in taken) for name in ("language", "certainty"))
    named = language_id.identify(docs, tagger, (language, certainty))
    return named.where((F.col(language) != language_id.UNDETERMINED) & (F.col(certainty) >= LEAST_CERTAIN)).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside: the longest."""
    rows = _numbered(spark, docs)
    found = digest_index.deduplicate(_by_number(rows), digest_index.new_index(spark, digest_index.buckets_for(rows)))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group")), -F.coalesce(F.char_length("doc.text"), F.lit(0)))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    _few_at_once(spark)
    rows = _numbered(spark, docs)
    found = near_duplicates.near_duplicates(_by_number(rows))
    return _first_of_each(rows, found.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    rows = _numbered(spark, docs)
    taken = source_mix.take_copies(rows.select("doc.doc_id", "doc.source", "doc.text", "row"), keep=("row",)).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(taken.select("row", "copies"), "row").select("doc", copies.alias("copy")).select("doc.*")


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document; one that the mix takes twice gets different ones each time."""
    _few_at_once(spark)
    return sampled_pieces.sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", in_known_language),
    ("exact de-duplication", without_exact_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("SentencePiece sampling", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
