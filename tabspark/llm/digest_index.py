"""Exact de-duplication against a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest. A batch of documents is reduced
to one candidate for each digest, the candidates that the index lacks are found by a sort-merge
anti-join, and these are appended. Everything runs on DataFrame functions; only digests, lengths
and ids are shuffled, never texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import work_dir

#: Characters that don't count when texts are compared.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
#: Least number of buckets of a new index, and the digests that a bucket should hold at most: about 100 MB.
BUCKETS, BUCKET_ROWS = 32, 2_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space, in lower-case hexadecimal; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def buckets_for(docs: DataFrame) -> int:
    """Buckets of an index that is to hold the texts of ``docs``: a power of two, more for more documents."""
    return max(BUCKETS, 1 << (docs.count() // BUCKET_ROWS).bit_length())


def open_index(spark: SparkSession, table: str, location: str, buckets: int = BUCKETS) -> str:
    """Registers the index kept at ``location`` as ``table``, new and empty if nothing is there.

    ``buckets`` belongs to the files: an index is always opened with the number that it was made with.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, n_chars BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def new_index(spark: SparkSession, buckets: int = BUCKETS) -> str:
    """An empty index in a folder of its own under the shared work folder."""
    return open_index(spark, f"text_digests_{uuid.uuid4().hex}", work_dir(spark, "digest-index"), buckets)


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Decides for every document of ``docs`` which document with its text stays, and records it.

    Texts are equal when they agree without white space. A text that the index knows keeps the
    document recorded there; of the others, the row with the most code points stays, then the
    smallest ``doc_id``. Returns one row per input row: ``doc_id, keep_id, group_size`` (rows of
    this batch with the text), ``kept, text_sha256``. Null and empty texts equal each other. Rows
    that share both id and text can't be told apart and get the same answer. Rows without an id
    stay only if no row with an id has their text and length.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "digests")
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(text_digest(F.col("text"))).alias("digest"),
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("low_id")))
    rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")).select(
        "digest", (-F.col("best.low_id")).alias("keep_id"), F.col("best.n_chars").alias("n_chars"), "group_size",
    ).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    known = spark.table(index)
    fresh = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id", "n_chars")
    buckets = spark.sql(f"DESCRIBE TABLE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type
    fresh.repartition(int(buckets), "digest").write.insertInto(index)

    spark.catalog.refreshTable(index)
    decided = groups.select("digest", "group_size").join(spark.table(index).hint("merge"), "digest")
    decided.select("digest", "keep_id", "group_size").write.parquet(f"{folder}/decided")
    return rows.join(spark.read.parquet(f"{folder}/decided"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
