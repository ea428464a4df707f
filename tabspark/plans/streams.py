"""Streaming jobs run to completion over everything delivered so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabspark.session import work_dir
from tabspark.sources.tables import table_path
from tabspark.streaming import feed


def stream_account_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the change feed as a stream and return each subscriber's latest state.

    Progress lives in ``<out_dir>/checkpoint``; running again with the same ``out_dir``
    resumes from it and processes only newly delivered files.
    """
    out_dir = out_dir or work_dir(spark, "account_state")
    query = feed.start_account_state(spark, table_path(data_dir, "account_updates"), f"{out_dir}/state", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return feed.account_state_table(spark, f"{out_dir}/state")


def stream_delivery_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit each delivered change file as the feed streams in."""
    out_dir = out_dir or work_dir(spark, "delivery_quality")
    query = feed.start_delivery_quality(spark, table_path(data_dir, "account_updates"), f"{out_dir}/state", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return feed.delivery_quality_table(spark, f"{out_dir}/state")
