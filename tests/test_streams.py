"""Streaming jobs reach the batch answer, also when stopped and resumed between deliveries."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tabspark.plans import streams, streams_sql
from tabspark.streaming import feed
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("stream_account_updates", streams_sql.STREAM_ACCOUNT_UPDATES_SQL),
        ("stream_delivery_quality", streams_sql.STREAM_DELIVERY_QUALITY_SQL),
    ],
)
def test_one_run_matches_batch_sql(spark, data_root, folder, name, sql):
    data_dir = str(data_root / folder)
    assert_same_rows(getattr(streams, name)(spark, data_dir, tempfile.mkdtemp(prefix="stream-")), data_dir, sql)


def _deliver(table, folder, parts, start, stop):
    """Write delivery files ``start..stop`` of the feed, ordered by arrival, into ``folder``."""
    n = table.num_rows
    for i in range(start, stop):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        staging = os.path.join(folder, f".part-{i:03d}.parquet.tmp")
        pq.write_table(chunk, staging)
        os.replace(staging, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize(
    "start,read,sql",
    [
        (feed.start_account_state, feed.account_state_table, streams_sql.STREAM_ACCOUNT_UPDATES_SQL),
        (feed.start_delivery_quality, feed.delivery_quality_table, streams_sql.STREAM_DELIVERY_QUALITY_SQL),
    ],
)
def test_resume_after_stop_counts_each_row_once(spark, data_root, start, read, sql):
    data_dir = str(data_root / "odd")
    table = pq.read_table(os.path.join(data_dir, "account_updates.parquet")).sort_by("delivered_at")
    work = tempfile.mkdtemp(prefix="stream-resume-")
    source = os.path.join(work, "feed")
    os.makedirs(source)
    _deliver(table, source, 6, 0, 2)
    start(spark, source, f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1).awaitTermination()
    # Restart from the same checkpoint after more files arrived, then once more with nothing new.
    _deliver(table, source, 6, 2, 6)
    start(spark, source, f"{work}/state", f"{work}/ckpt", max_files_per_trigger=2).awaitTermination()
    start(spark, source, f"{work}/state", f"{work}/ckpt").awaitTermination()
    assert_same_rows(read(spark, f"{work}/state"), data_dir, sql)
