"""Training-data jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm import digest_index, language_id, language_model, near_duplicates as near, personal_data as personal
from tabspark.llm import quality, repeated_passages, sampled_pieces, source_mix, syncmers, token_alignment, token_counts


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes, repeats counted."""
    taken = source_mix.take_copies(documents(spark, folder))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Syncmer fingerprints of all documents, tried on an edited version of each text."""
    return syncmers.fingerprint_documents(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal without white space."""
    docs = documents(spark, folder)
    return digest_index.deduplicate(docs, digest_index.new_index(spark, digest_index.buckets_for(docs)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles; the first of each stays."""
    return near.near_duplicates(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document for the byte-level BPE tokenizer in the folder ``TOKENIZER_DIR``."""
    return token_counts.count_tokens(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    return language_id.identify_languages(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    return quality.score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from the documents outside the held-out fold."""
    return language_model.score_documents(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, payment cards and phone numbers."""
    return personal.find_personal_data(documents(spark, folder))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document for the SentencePiece model in the folder ``TOKENIZER_DIR``."""
    return sampled_pieces.sample_pieces(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level BPE tokenizer and of the SentencePiece model in ``TOKENIZER_DIR`` line up in every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_tokens(documents(spark, folder), *files)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that stood earlier in the corpus."""
    return repeated_passages.remove_repeated_passages(documents(spark, folder)).drop("kept")
