"""Streaming jobs over the account change feed.

Both jobs use Structured Streaming state: the checkpoint records which delivered files were
consumed and the state store holds per-key aggregates, so a stopped query resumes where
it left off. Each micro-batch's changed aggregates are appended by ``foreachBatch`` into an epoch
folder of a state table; readers take each key's row from its latest epoch, so an epoch
replayed after a failure (same rows again) changes nothing.

No watermark is set: a change can arrive weeks late and must still count, so the state is
kept for every key; the queries run on the RocksDB state store, which keeps it on local
disk rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.functions.text import is_blank, parse_number
from tabspark.session import is_directory
from tabspark.spec import ACCOUNT_UPDATE_SCHEMA, ATTRIBUTE_NAMES

LATE_AFTER_MICROS = 86_400 * 1_000_000


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of delivered Parquet files, with its declared schema.

    ``path`` is a folder that receives delivery files, or one Parquet file (read through its
    folder with a file-name filter).
    """
    reader = spark.readStream.schema(ACCOUNT_UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    trimmed = path.rstrip("/")
    folder, name = trimmed.rsplit("/", 1) if "/" in trimmed else (".", trimmed)
    if not is_directory(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _epoch_writer(table_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Appending never removes data; a replayed epoch adds identical rows, which the
        # readers' latest-per-key step collapses, and a failed attempt leaves no files.
        batch.write.mode("append").parquet(f"{table_dir}/epoch={epoch_id}")

    return write


# State kept on local disk instead of executor memory: the de-duplication state holds every
# change id ever seen, which grows with the feed.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def _run(agg: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None):
    """Start the query with the RocksDB state store; the session's own setting is restored
    once the query has started (a query keeps the configuration it started with)."""
    spark = agg.sparkSession
    previous = spark.conf.get(_PROVIDER_KEY, None)
    spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return _start(agg, table_dir, checkpoint_dir, available_now, name)
    finally:
        if previous is None:
            spark.conf.unset(_PROVIDER_KEY)
        else:
            spark.conf.set(_PROVIDER_KEY, previous)


def _start(agg: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool, name: str | None):
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(table_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_per_key(table: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in table.columns if c not in keys and c != "epoch"]
    latest = table.groupBy(*keys).agg(F.max(F.struct("epoch", *values)).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values])


# --- latest state per subscriber -------------------------------------------------------


def account_state_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: per customer, the latest change and the number of distinct changes.

    Redelivered copies are dropped by ``update_id`` first (state: the ids seen), so
    ``changes`` counts each change once whatever the arrival order.
    """
    changes = feed.dropDuplicates(["update_id"])
    return changes.groupBy("customerID").agg(
        F.max(F.struct("changed_at", "update_id", "change_type", *ATTRIBUTE_NAMES)).alias("latest"),
        F.count(F.lit(1)).alias("changes"),
    )


def start_account_state(
    spark: SparkSession, feed_path: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start (or resume) the latest-state query; returns the ``StreamingQuery``."""
    agg = account_state_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    flat = agg.select(
        "customerID",
        *[F.col(f"latest.{c}").alias(c) for c in ["update_id", "change_type", "changed_at", *ATTRIBUTE_NAMES]],
        F.col("changes").cast("long").alias("changes"),
    )
    return _run(flat, table_dir, checkpoint_dir, available_now)


def account_state_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current state written by the query: one row per customer."""
    latest = _latest_per_key(spark.read.parquet(table_dir), ["customerID"])
    return latest.select(
        "customerID", "update_id", "change_type", "changed_at",
        (F.col("change_type") == "delete").alias("deleted"), "changes", *ATTRIBUTE_NAMES,
    )


# --- per delivered file audit ----------------------------------------------------------


def delivery_quality_stream(feed: DataFrame) -> DataFrame:
    """Streaming aggregate per (delivered file, change id): row count and row flags.

    Copies of a change are identical rows, so per id one count and the flags of the row
    suffice; the per-file audit is a small aggregation of this state table.
    """
    upsert = F.col("change_type") == "upsert"
    flagged = feed.select(
        "source_file",
        "update_id",
        "delivered_at",
        ((F.unix_micros("delivered_at") - F.unix_micros("changed_at")) > F.lit(LATE_AFTER_MICROS)).cast("long").alias("_late"),
        (F.col("change_type") == "delete").cast("long").alias("_delete"),
        (upsert & is_blank(F.col("TotalCharges"))).cast("long").alias("_blank"),
        (upsert & parse_number(F.col("TotalCharges")).isNull()).cast("long").alias("_missing"),
    )
    return flagged.groupBy("source_file", "update_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("_late").alias("late_rows"),
        F.sum("_delete").alias("deletes"),
        F.sum("_blank").alias("blank_totals"),
        F.sum("_missing").alias("missing_totals"),
        F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"),
    )


def start_delivery_quality(
    spark: SparkSession, feed_path: str, table_dir: str, checkpoint_dir: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    agg = delivery_quality_stream(read_feed_stream(spark, feed_path, max_files_per_trigger))
    return _run(agg, table_dir, checkpoint_dir, available_now)


def delivery_quality_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per delivered file: rows, redelivered copies, late rows, deletes, unusable totals."""
    per_id = _latest_per_key(spark.read.parquet(table_dir), ["source_file", "update_id"])
    return per_id.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.sum("deletes").cast("long").alias("deletes"),
        F.sum("blank_totals").cast("long").alias("blank_totals"),
        F.sum("missing_totals").cast("long").alias("missing_totals"),
        F.min("first_delivered").alias("first_delivered"),
        F.max("last_delivered").alias("last_delivered"),
    )
